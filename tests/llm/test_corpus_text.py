"""Corpus operators against plain Python on made-up texts with odd rows."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import alike, bwt, fingerprints, near_duplicates, pii, quality, repeated_text
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    words = re.findall(WORD, text or "")
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures(made_docs, made_texts):
    rows = quality.judge(made_docs).select(
        "row.ranges", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(rows) == len(made_texts)
    for place, *values in rows:
        assert tuple(values) == measured(made_texts[place])


def test_quality_verdict_does_not_depend_on_rule_order(made_docs):
    def kept(rules):
        ordered = [*quality.BASE_RULES, *rules]
        return {r[0] for r in quality.measure(made_docs).filter(
            quality.first_rejection(ordered).isNull()).select("row.doc_id").collect()}

    assert kept(quality.RULES) == kept(quality.RULES[::-1])
    assert {r.doc_id for r in quality.keep_good(made_docs).collect()} == kept(quality.RULES)


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(WORD, text or "")]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(made_docs, size):
    docs = {r.doc_id: shingles(r.text, size) for r in made_docs.collect()}
    parent = {k: k for k in docs}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in docs:
        for b in docs:
            both = len(docs[a] & docs[b])
            if a < b and both and 100 * both >= 80 * len(docs[a] | docs[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.near_duplicate_groups(made_docs, shingle_words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), root(k)) for k, s in docs.items()}


def components_of(spark, sets):
    """Groups of documents whose shingles are the single words of ``sets``."""
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in s)) for i, s in enumerate(sets)],
                                 "doc_id long, text string")
    return {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, shingle_words=1).collect()}


@pytest.fixture(params=[2048, 50])
def block_members(request, monkeypatch):
    """Groups that fit into one task, and the same groups dealt into blocks."""
    monkeypatch.setattr(alike, "BLOCK_MEMBERS", request.param)


@pytest.mark.usefixtures("block_members")
def test_long_lists_without_a_middle_lose_no_link(spark):
    # Each document is similar only to the one before and the one after it.
    windows = [set(range(20 * i, 20 * i + 300)) for i in range(280)]
    assert set(components_of(spark, windows).values()) == {0}


@pytest.mark.usefixtures("block_members")
def test_shortened_copies_stay_with_their_base(spark):
    # The copies lack other words each and are similar only to the base; 1.25 ** 30 lies between 697 and 820.
    rng = random.Random(3)
    copies = [set(rng.sample(range(820), rng.choice([697, 815]))) for _ in range(400)]
    assert set(components_of(spark, [set(range(820)), *copies]).values()) == {0}


@pytest.mark.usefixtures("block_members")
def test_varied_copies_equal_brute_force(spark):
    # Most copies are too unlike each other to be linked, and some also to their base.
    rng = random.Random(8)
    sets = [set(range(300))]
    for i in range(400):
        lost = set(rng.sample(range(300), rng.randint(9, 40)))
        sets.append(set(range(300)) - lost | {1000 * i + 1000 + w for w in lost})
    groups = {i: {i} for i in range(len(sets))}
    for a, b in itertools.combinations(range(len(sets)), 2):
        if groups[a] is not groups[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    found = components_of(spark, sets)
    assert found == {i: min(group) for i, group in groups.items()}
    assert 50 < len(set(found.values())) < 400


def test_common_values_of_many_columns(monkeypatch):
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 90, 60)) for _ in range(12)]
    owner = np.repeat(np.arange(12), [len(s) for s in sets])
    monkeypatch.setattr(alike, "COLUMNS", 7)
    common = alike.common_values(owner, np.concatenate(sets), 12)
    assert common.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_rows_that_repeat_key_and_text_stay_once(spark):
    rows = [(1, "alpha beta gamma delta river stone"), (1, "alpha beta gamma delta river stone"),
            (1, "quiet early green house north light"), (2, "paper cloud water stone river delta")]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))


def test_merged_transforms_settle_suffixes_and_find_repeats():
    """Runs of repeated starts equal brute force; suffixes that share nothing leave the merge."""
    rng, depth = random.Random(5), 12
    strings = [bytes(rng.choices(b"ab", k=rng.randint(depth, 60))) for _ in range(60)] + [b"ab" * 20] * 3
    counts = np.array([len(s) - depth + 1 for s in strings])
    seen, expected = set(), set()
    for number, string in enumerate(strings):
        for start in range(counts[number]):
            piece = string[start:start + depth]
            if piece in seen:
                expected.add((number, start))
            seen.add(piece)
    runs = bwt.repeated_starts(strings, counts, depth, 300)
    assert {(n, s) for n, first, end in zip(*(r.tolist() for r in runs)) for s in range(first, end)} == expected
    transforms = [bwt.transform(np.frombuffer(s + bwt.END_MARK, np.uint8), np.zeros(1, int))[1] for s in (b"abcdefgh", b"abcdxyzw")]
    merged, _ = bwt.merge_blocks(transforms, 3)
    assert len(merged) < 9


def test_repeated_text_equals_brute_force(made_docs):
    seen, expected = set(), {}
    for key, text in sorted((r.doc_id, r.text or "") for r in made_docs.collect()):
        data = text.encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        expected[key] = bytes(b for b, g in zip(data, gone) if not g)
    found = repeated_text.remove_repeated(made_docs, whole_characters=False).select("row.doc_id", "kept").collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_personal_data_at_its_place():
    for text, hidden in [("write jo.doe [at] mail [dot] example (dot) com", "jo.doe [at] mail [dot] example (dot) com"),
                         ("call +four nine 151 555 three two one now", "+four nine 151 555 three two one"),
                         ("card 4111 1111 1111 111 one.", "4111 1111 1111 111 one"),
                         ("host 10.zero.0.7 up", "10.zero.0.7"),
                         ("host １０.0.0.7 up", "１０.0.0.7")]:
        plain, spans = pii.find_all(text)
        assert [text[s.start:s.end] for s in spans] == [hidden]
    assert pii.find_all("one two three dots at home, the dot is red")[1] == []


def test_disguised_ends_of_plain_data_are_masked():
    for text, clean in [("call +1 212 555 01 two three now", "call [PHONE] now"),
                        ("bob@mail.example dot com", "[EMAIL]")]:
        plain, spans = pii.find_all(text)
        assert set(plain) < set(spans)
        assert pii.mask(text, spans) == clean


def test_masked_texts_keep_columns(made_docs):
    masked = pii.mask_personal_data(made_docs)
    assert masked.columns == made_docs.columns
    texts = {r.text for r in masked.collect()}
    assert {"mail [EMAIL] now", "[IP] [PHONE]", None, ""} <= texts


def test_fingerprints_recover_the_difference(spark):
    lines = [f"line {i}" for i in range(40)]
    rows = [("\n".join(lines[:a]), "\n".join(lines[b:c])) for a, b, c in
            [(40, 0, 40), (40, 10, 40), (3, 0, 40), (1, 5, 6), (20, 20, 40)]] + [("", ""), ("", "a")]
    keys = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", fingerprints.digests(F.col("a")).alias("x"), fingerprints.digests(F.col("b")).alias("y"))
    tables = keys.select("*", *[fingerprints.table(F.col(c), fingerprints.slots_for(F.size(c))).alias(f"t{c}")
                                for c in "xy"])
    for r in tables.select("a", "b", fingerprints.likeness(*map(F.col, ("x", "y", "tx", "ty"))).alias("like")).collect():
        a, b = (set(filter(None, t.split("\n"))) for t in (r.a, r.b))
        assert r.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


@pytest.mark.parametrize("start", [-50, 2 ** 60])
def test_every_text_meets_the_next(spark, start):
    docs = spark.createDataFrame([(k, f"t{k}") for k in range(start, start + 550, 7)], "doc long, text string")
    keys = Counter(r.doc for r in docs.collect())
    order = sorted(keys)
    follow = dict(zip(order, order[1:] + order[:1]))
    assert {r.doc: r.next for r in fingerprints.with_next_text(docs).collect()} == {
        k: f"t{n}" for k, n in follow.items()}


def test_the_plan_that_finds_the_next_text_is_as_small_for_many_partitions(spark, capsys):
    docs = spark.range(2000).selectExpr("id AS doc", "string(id) AS text")
    before, sizes = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (4, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            fingerprints.with_next_text(docs).explain(True)
            sizes.append(len(capsys.readouterr().out))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes[1] < 1.5 * sizes[0]


def test_empty_tables(made_docs):
    none = made_docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert fingerprints.with_next_text(none.select(F.col("doc_id").alias("doc"), "text")).count() == 0
    assert repeated_text.without_repeated_text(none).count() == 0
    assert quality.keep_good(none).count() == 0
    assert pii.mask_personal_data(none).count() == 0
