"""Near-duplicate documents from bottom-k sketches of one hash function.

1. Every document's shingle set is hashed once; its ``KEPT`` smallest hashes
   are its sketch.  Documents with equal sets form a class, and one of them
   stands for it from here on.
2. Inverted lists of the retained values bring similar documents together.  These
   share most of their sketches, so each document uses only its rarest values:
   as many as leave too few others for a similar pair to share.  Common passages
   rarely get among them.
3. In each list, sketches are compared.  What the sketch of a union holds of both
   sets is at most what their sketches have in common, so pairs with too little in
   common go.  The others connect documents to clusters.
4. Within each cluster the full sets are compared, and similar documents linked.

Neither step writes pairs: ``alike`` compares inside tasks and sends out only what
connects a group.  Links are exact; texts are used whole.  A null text, or one without
words, has no shingles and links with nothing.  Rows that repeat a document id count
as one document for the result, with the sets of both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.alike import Rule, links_within
from keyflow.llm.columns import free_name, written
from keyflow.llm.components import components
from keyflow.llm.shingles import shingle_sets
from keyflow.session import configure

KEPT = 64
# Percent.  Sketch estimates of a similarity of 0.8 vary by 5; six times that is left as room.
ROOM = 30


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc``, ``n``, ``digest``, ``sketch``) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets([t or "" for t in batch.column(1).to_pylist()], shingle_words))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([s[:KEPT].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc", "n", "digest", "sketch"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, n long, digest binary, "
                                "sketch array<long>")


def postings(classes: DataFrame, percent: int) -> DataFrame:
    """(``group``: a value used to find partners, ``doc``, ``weight``: how common the document's values are)."""
    values = classes.select("doc", "n", F.explode("sketch").alias("group"))
    lists = values.groupBy("group").agg(F.count("*").alias("size"))
    kept = F.least("n", F.lit(KEPT))
    return values.join(lists, "group").withColumns({
        "rarity": F.row_number().over(Window.partitionBy("doc").orderBy("size", "group")),
        "weight": F.sum("size").over(Window.partitionBy("doc")) / kept,
    }).filter((F.col("size") > 1) & (F.col("rarity") <= F.floor(kept * (100 - percent + ROOM) / 100) + 1)).select(
        "group", "doc", "weight")


def maybe_similar(percent: int) -> Rule:
    """Whether two sets can be similar, by their sizes and the common values of their sketches."""
    def rule(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> np.ndarray:
        most = np.maximum(a, b)
        return (100 * np.minimum(a, b) >= percent * most) & (100 * common >= (percent - ROOM) * np.minimum(most, KEPT))
    return rule


def similar(percent: int) -> Rule:
    """Whether ``100 * intersection >= percent * union``."""
    return lambda a, b, common: (100 + percent) * common.astype(np.int64) >= percent * (a + b)


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(``doc``, ``n``, ``held``) with all shingle hashes of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets([t or "" for t in batch.column(1).to_pylist()], shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc", "n", "held"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, n long, held array<long>")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) for every document.

    ``component_id`` is the smallest key that links lead to from the document.
    """
    texts = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    sketched = written(sketches(texts, shingle_words), "sketches")
    classes = written(sketched.filter("n > 0").groupBy("digest").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "classes")

    used = written(postings(classes, percent), "postings")
    sketch_facts = classes.select("doc", "n", F.col("sketch").alias("held"))
    clusters = components(links_within(used, sketch_facts, maybe_similar(percent), percent))
    weights = used.groupBy("doc").agg(F.first("weight").alias("weight"))
    members = written(clusters.select(F.col("component").alias("group"), F.col("id").alias("doc")).join(
        weights, "doc").select("group", "doc", "weight"), "clusters")
    sets = written(full_sets(texts.join(members.select("doc"), "doc", "left_semi"), shingle_words), "sets")
    groups = components(links_within(members, sets, similar(percent), percent))

    placed = classes.select("digest", "doc").join(groups.withColumnRenamed("id", "doc"), "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component"))
    return sketched.select("doc", "n", "digest").join(placed, "digest", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                           percent: int = 80) -> DataFrame:
    """The documents without those that have a similar one with a smaller key in their group.

    Of rows that repeat both key and text, one stays.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, percent)
    mark = free_name(docs, "repeated")
    extra = groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias(mark))
    return docs.join(extra, docs[key] == extra[mark], "left_anti").dropDuplicates([key, text])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents in the ``documents`` table, by shingles of four words."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))
