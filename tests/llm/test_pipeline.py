"""The whole way from documents to packed sequences, on a table with planted copies and junk."""

from pyspark.sql import functions as F

import corpus_pipeline

COPY, JUNK = 10 ** 12, 2 * 10 ** 12


def test_copies_and_junk_go_and_the_rest_is_packed_whole(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    long = docs.filter(F.size(F.split("text", " ")) > 100)
    near = long.withColumn("doc_id", F.col("doc_id") + COPY).withColumn("text", F.concat("text", F.lit(" madeup")))
    junk = docs.limit(5).withColumn("doc_id", F.col("doc_id") + JUNK).withColumn("text", F.lit("buy now " * 50))
    planted = docs.unionByName(near).unionByName(junk).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))
    planted.select(docs.columns).write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    kept = {p.doc_id for p in pieces}
    assert near.count() > 0 and not {i for i in kept if i >= COPY}
    assert len(kept) > docs.count() / 2

    def gapless(key, at):
        ends = {}
        for p in sorted(pieces, key=lambda p: (p[key], p[at])):
            assert p[at] == ends.get(p[key], 0)
            ends[p[key]] = p[at] + p.length
        return ends

    assert gapless("doc_id", "start") == {p.doc_id: p.doc_tokens for p in pieces}
    assert max(gapless("sequence_id", "offset").values()) <= 1024
