"""Session settings and shared output locations.

Jobs in this package take the caller's ``SparkSession``.  ``configure`` applies
the SQL settings the jobs rely on without touching cluster-level settings, and
``output_dir`` names a fresh folder for tables a job writes, under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import sys
import uuid
import zipfile
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution so hot zoos are split
# in joins (even when the split costs a shuffle after the join) and small
# shuffles are coalesced, and the RocksDB state store, which keeps large keyed
# state on disk for the streaming jobs and needn't look up each key to count its
# rows.  Python workers get long rows in batches
# of few megabytes: a batch's number of rows alone doesn't bound its size.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MODULES_BY_VALUE = (
    "keyflow.functions.folds",
    "keyflow.functions.avro",
    "keyflow.streaming.feeder",
    "keyflow.streaming.processors",
    "keyflow.streaming.stores",
    "keyflow.operators.stateful",
)


_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings of this package and make its Python code reach the workers.

    Python workers on a cluster may not have this package installed: the
    modules whose functions run inside tasks are pickled by value, and the
    package itself is zipped once into the shared folder and added to the
    context, so anything those functions import resolves on every executor.
    """
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    for name in _MODULES_BY_VALUE:
        module = sys.modules.get(name) or importlib.import_module(name)
        cloudpickle.register_pickle_by_value(module)
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    context_id = spark.sparkContext.applicationId
    if context_id in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    try:
        target = shared_dir(spark)
    except RuntimeError:
        return
    if "://" in target and not target.startswith("file:"):
        return
    folder = Path(target.removeprefix("file:")) / f"keyflow-code-{uuid.uuid4().hex[:12]}"
    folder.mkdir(parents=True, exist_ok=True)
    archive = folder / "keyflow.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, path.relative_to(package.parent).as_posix())
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(context_id)


def local_session(cores: int = 8, shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("keyflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder all executors share"
    )


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output table ``name``."""
    return f"{shared_dir(spark)}/keyflow-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
