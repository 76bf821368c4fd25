"""Infilling examples and prefix tries against plain versions; toxicity by held-out accuracy."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.llm import infilling, prefix_trie, toxicity


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(key, text):
    """Form, output and lengths of a text's example, made step by step."""
    units = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{key}")[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_infilling_equals_a_plain_version(spark, made_texts):
    # Made up for the test: texts full of marks, signs of replacement patterns and wide characters.
    odd = ["a <P> b", "<S", "x<M", "<P", "$1 \\2 $$ {3}", "\\", "<" * 50, "😀é\r\n" * 40, "word " * 200_000, "z" * 300_000]
    texts = [*made_texts, *(t for t in odd for _ in range(12))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Whole string")
    rows = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_units, row.form, row.output, row.prefix_chars, row.middle_chars) == plain_example(row.doc_id, text)
        assert row.back == text and row.Whole == "kept"
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_infilling_without_rows_and_with_clashing_names(spark):
    docs = spark.createDataFrame([(5, "a b c", "x", 1)], "id long, output string, form string, n_units int")
    row = infilling.fill_in_middle(docs, "id", "output").first()
    assert (row.n_units, row.form, row.output) == plain_example(5, "a b c")[:3]
    assert infilling.fill_in_middle(docs.limit(0), "id", "output").count() == 0


def plain_trie(chats):
    """All nodes of the trie of {conversation: turns}, from sets of prefixes."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, nodes = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c in sorted(members[path]) if len(chats[c]) == len(path))
        nodes[min(members[path]), len(path)] = (min(members[path[:-1]]) if path else None, len(members[path]),
                                                len(children[path]), leaves[path], saved[path], sha(ends))
    return nodes


@pytest.fixture(scope="module")
def made_chats():
    """Made up for the test: chats with common starts, many copies, one very long and some without turns."""
    rng = random.Random(3)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("yes", "no é", "", "tell me more")]
    starts = [tuple(rng.choices(turns, k=rng.randint(1, 6))) for _ in range(8)]
    chats = {i: rng.choice(starts) + tuple(rng.choices(turns, k=rng.randint(0, 3))) for i in range(-20, 400)}
    chats |= {i: starts[0] for i in range(1000, 1300)}
    chats |= {2000: starts[0] + tuple(rng.choices(turns, k=3000)), 2001: (), 1_999: ()}
    return chats


@pytest.mark.parametrize("rows_in_block", [3, 10_000])
def test_trie_equals_a_plain_version(spark, made_chats, rows_in_block):
    rows = [(c, t, role or None, text or None, 1) for c, turns in made_chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in made_chats], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_block)
    try:
        found = prefix_trie.prefix_trie(turns, conversations=ids).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(found) == len(nodes)
    assert nodes == plain_trie(made_chats)


def test_trie_of_nothing_ties_and_null_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # Two turns of one number come in one order in all conversations, and repeated rows stay.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (None, 0, "user", "a"),
            (3, None, "user", "x"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert nodes == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1, (3, 3): 1}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made up for the test: random words, and in one text of four also harmless stand-ins for insults."""
    rng = random.Random(9)
    common = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    rude = ["zonkhead", "zonkheads", "blurgfaced", "quimbler"]
    rows = []
    for i in range(1500):
        words = rng.choices(common, k=rng.randint(20, 200))
        toxic = i % 4 == 0
        for _ in range(rng.randint(2, 5) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice([*rude, "qu1mbl3r"]))
        rows.append((i, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_toxicity_on_texts_held_out(labelled):
    model = toxicity.fit_toxicity(labelled.filter("doc_id % 3 <> 1"))
    held = toxicity.score_toxicity(labelled.filter("doc_id % 3 = 1"), model).select("row.toxic", "score").collect()
    toxic, clean = ([r.score for r in held if r.toxic == label] for label in (1, 0))
    assert sum(s >= toxicity.TOXIC_FROM for s in toxic) >= 0.95 * len(toxic)
    assert sum(s >= toxicity.TOXIC_FROM for s in clean) <= 0.02 * len(clean)
    assert all(0 <= s <= 1 for s in toxic + clean)


def test_toxicity_of_odd_texts(spark, labelled):
    model = toxicity.fit_toxicity(labelled)
    texts = [None, "", " \n", "!!!", "_", "@", "quimbler", "ab " * 700_000 + "you quimbler " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "features long, text string")
    scores = {r.features: r.score for r in toxicity.score_toxicity(docs, model).select("row.features", "score").collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[7] > 0.7 > scores[1]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_features_do_not_depend_on_the_size_of_pieces(monkeypatch):
    lexicon = toxicity.Lexicon(frozenset({"quim"}), frozenset({"zonk"}))
    text = "You quimbler! a zonk, st.up1d THE word " * 50
    whole = lexicon.features(text)
    monkeypatch.setattr(toxicity, "PIECE", 37)
    assert lexicon.features(text) == whole
    assert whole[0] == whole[4] == 50 and whole[2] == 50


def test_toxicity_without_labels_of_both_kinds(spark, labelled):
    docs = labelled.limit(3)
    for rows, score in ((labelled.limit(0), 0), (labelled.filter("toxic = 1"), 1), (labelled.withColumn("toxic", F.lit(None)), 0)):
        model = toxicity.fit_toxicity(rows)
        assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {score}
