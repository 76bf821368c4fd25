"""Token, language, chat and archive operators: round trips, library equality and held-out accuracy."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyflow.llm import bpe, chat, language, packing, tokens, transducer, warc
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(tokens.default_tokenizer())


def test_encoder_equals_the_library(library, vocabulary):
    rng = random.Random(1)
    parts = ["'", "s", "ll", "re", " ", "  ", "\n", "\t", "\x85", "a", "É", "1", "²", "!", "<|endoftext|>", "😀", "中"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, bpe.encode(texts, vocabulary), strict=True):
        assert ids.tolist() == library(text)
        assert bpe.decode(ids, vocabulary) == text


def test_words_common_to_batches_are_merged_once(vocabulary, monkeypatch):
    merged, merge = [], bpe.merge_words
    monkeypatch.setattr(bpe, "merge_words", lambda words, v: merged.extend(words.to_pylist()) or merge(words, v))
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 1000)
    known, batches = bpe.KnownWords(), [["a fine day", ""], ["a day<|endoftext|> off", "fine"], ["x" * 2000], ["a fine day"]]
    found = [[ids.tolist() for ids in bpe.encode(texts, vocabulary, known)] for texts in batches[:2]]
    assert len(merged) == len(set(merged)) and b" day" in merged
    found += [[ids.tolist() for ids in bpe.encode(texts, vocabulary, known)] for texts in batches[2:]]
    assert found == [[ids.tolist() for ids in bpe.encode(texts, vocabulary)] for texts in batches]


def test_lexicon_numbers_its_words(tmp_path, vocabulary):
    words = sorted({b" the", b" then", b" than", b"a", b"ab", b"b", "é".encode()})
    ids, counts = bpe.merge_words(pa.array(words, pa.binary()), vocabulary)
    transducer.save(transducer.compile_words(words, ids, counts), tmp_path / "words.bin")
    found = transducer.Lexicon(tmp_path / "words.bin").find(pa.array([*words, b" th", b"abc", b"z"], pa.binary()))
    assert found.tolist() == [*range(len(words)), -1, -1, -1]


def test_encode_and_decode_jobs(spark, made_docs, made_texts, library, vocabulary):
    shared = spark.sparkContext.broadcast(vocabulary)
    lexicon = tokens.build_lexicon(spark, tokens.frequent_words(made_docs, shared, size=20), vocabulary)
    rows = tokens.decode_ids(tokens.encode_texts(made_docs, shared, lexicon), shared).collect()
    assert len(rows) == len(made_texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library(row.text)
        assert row.decoded == (row.text or "")


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    docs = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("long text "), F.when(F.col("id") == 7, 900_000).otherwise(500)))
    batches = docs.mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(batch.rows for batch in batches) == 4000
    assert sorted(batch.bytes for batch in batches)[-2] < 5_000_000


def test_packing_places_every_id_once(made_docs, library):
    docs = {r.doc_id: [*library(r.text), 0] for r in made_docs.collect()}
    sequences = {}
    for r in packing.pack(made_docs, tokens.default_tokenizer(), length=64).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == docs[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(docs[r.doc_id])
        assert zlib.crc32(r.ids) >= 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    sizes = []
    for number in sorted(sequences):
        end = 0
        for offset, length in sorted(sequences[number]):
            assert offset == end
            end += length
        sizes.append(end)
    assert sum(sizes) == sum(map(len, docs.values())) and set(sizes[:-1]) == {64}


def test_languages_on_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).filter("held_out")
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").filter("lang IS NOT NULL")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_texts_without_letters_have_no_language():
    model = language.LanguageModel.fit({"x": ["aab aba"] * 20, "y": ["ccd dcd"] * 20})
    names, scores, _ = model.predict(["", "12 !", "12 \u2764\ufe0f", "ab", "dc"])
    assert names == ["und", "und", "und", "x", "y"] and not scores[:3].any()
    assert language.LanguageModel.fit({}).predict(["a"])[0] == ["und"]


def test_chats_read_back(spark):
    # Made up for the test: texts that look like turn marks and escapes.
    said = ["hello", "<|end|>", "\\", "<", "|>", "<\\|", "a|\\>b", "", None, "<|assistant|>\\"]
    rows = [(c, t, ("user", "assistant")[t % 2], said[(c * 3 + t) % len(said)]) for c in range(10) for t in range(4)]
    rows += [(99, 0, "assistant", "first"), (99, 1, None, "odd"), (98, 0, "user", "no answer")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns)
    found = chats.select("conv_id", "valid", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                         chat.loss_text(F.col("segments")).alias("loss")).collect()
    assert len(found) == 12
    for r in found:
        wanted = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == wanted
        assert r.loss == "".join(text for role, text in wanted if role == "assistant")
        assert r.valid == (r.conv_id < 98)


def test_archives_round_trip(spark):
    pages = [(i, f"http://a b/{i}", html) for i, html in
             enumerate(["<p>x</p>", "", None, "<p>x</p>", "é" * 400_000, "WARC/1.1\r\n\r\n", "<p>x</p>"])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(df)).collect()
    payloads = {}
    for r in sorted(chunks, key=lambda r: (r.record_id, r.chunk)):
        assert len(r.data) <= warc.CHUNK
        payloads[r.record_id] = payloads.get(r.record_id, b"") + bytes(r.data)
    for key, _, html in pages:
        data = (html or "").encode()
        first = min(k for k, _, h in pages if (h or "") == (html or ""))
        last = next(r for r in chunks if r.record_id == warc.record_name(key) and r.last)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (last.record_type, last.payload_bytes) == ("response" if first == key else "revisit", len(data))
        assert payloads[warc.record_name(key)] == (data if first == key else b"")
