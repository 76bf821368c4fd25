"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, is written as Parquet and
read again by the next.  ``run`` applies all of them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.columns import written
from keyflow.llm.near_duplicates import keep_one_of_each_group
from keyflow.llm.packing import pack
from keyflow.llm.pii import mask_personal_data
from keyflow.llm.quality import keep_good
from keyflow.llm.repeated_text import without_repeated_text
from keyflow.llm.tokens import default_tokenizer
from keyflow.session import configure


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    configure(spark)
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    configure(spark)
    return keep_one_of_each_group(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur earlier in the corpus."""
    configure(spark)
    return _counted(without_repeated_text(docs))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by marks."""
    configure(spark)
    return _counted(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and cut them into training sequences."""
    configure(spark)
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
