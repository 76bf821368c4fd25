"""Token ids of whole texts as Spark jobs, and the lexicon of a corpus's frequent words.

``frequent_words`` counts the words of all documents and keeps the ``size``
most frequent.  ``build_lexicon`` compiles them into a transducer file that
Spark copies to every executor, where workers map it into memory.  A null text
is encoded like an empty one and has no ids.  Every row is encoded on its own,
so ties, repeated rows and other columns make no difference.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from keyflow.llm import bpe, transducer
from keyflow.session import configure

LEXICON_WORDS = 100_000
TOKENIZER = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def frequent_words(docs: DataFrame, vocabulary, text: str = "text", size: int = LEXICON_WORDS) -> list[bytes]:
    """The ``size`` most frequent words over all documents, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = vocabulary.value.classes
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            while texts:
                chars, n = 0, 0
                while n < len(texts) and chars < bpe.BATCH_CHARS:
                    chars, n = chars + len(texts[n]), n + 1
                words = bpe.split_words(texts[:n], classes)
                texts = texts[n:]
                index = np.delete(words.index, words.separators)
                times = np.bincount(index, minlength=len(words.distinct))
                seen = pa.array(times > 0)
                yield pa.RecordBatch.from_arrays(
                    [words.distinct.filter(seen), pa.array(times[times > 0], pa.int64())], ["word", "times"])

    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word binary, times long")
    top = (counts.groupBy("word").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "word").limit(size))
    return sorted(bytes(row.word) for row in top.select("word").toLocalIterator())


def build_lexicon(spark: SparkSession, words: list[bytes], vocabulary: bpe.Vocabulary) -> str:
    """Compile the words and hand the file to the executors; returns its name there."""
    ids, counts = bpe.merge_words(pa.array(words, pa.binary()), vocabulary)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="keyflow-"), name)
    transducer.save(transducer.compile_words(words, ids, counts), path)
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def _lexicon(name: str | None) -> transducer.Lexicon | None:
    return transducer.Lexicon(SparkFiles.get(name)) if name else None


def map_column(df: DataFrame, source: str, result: str, kind: pa.DataType,
               convert: Callable[[list], Iterator]) -> DataFrame:
    """Add column ``result`` (replacing one of that name): ``convert`` of the values of ``source``."""
    kept = [c for c in df.columns if c.lower() != result.lower()]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{source}`").alias("source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(convert(batch.column(1).to_pylist()), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["row", "result"])

    schema = T.StructType([rows.schema["row"], T.StructField("result", from_arrow_type(kind))])
    mapped = rows.mapInArrow(run, schema)
    return mapped.select("row.*", F.col("result").alias(result))


def encode_texts(docs: DataFrame, vocabulary, lexicon: str | None = None, text: str = "text",
                 ids: str = "ids") -> DataFrame:
    """Add the ids of each text, as little-endian unsigned 32-bit integers in one binary value."""
    def convert(texts: list[str | None]) -> Iterator[bytes]:
        for found in bpe.encode([t or "" for t in texts], vocabulary.value, _lexicon(lexicon)):
            yield found.astype("<u4").tobytes()

    return map_column(docs, text, ids, pa.binary(), convert)


def decode_ids(encoded: DataFrame, vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for."""
    def convert(values: list[bytes | None]) -> Iterator[str]:
        for value in values:
            yield bpe.decode(np.frombuffer(value or b"", "<u4"), vocabulary.value)

    return map_column(encoded, ids, decoded, pa.string(), convert)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of ids and decoded text."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = bpe.Vocabulary.load(tokenizer_file or default_tokenizer())
    shared = spark.sparkContext.broadcast(vocabulary)
    lexicon = build_lexicon(spark, frequent_words(docs, shared), vocabulary)
    encoded = encode_texts(docs, shared, lexicon).select(
        "doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"))
    return decode_ids(encoded, shared).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
