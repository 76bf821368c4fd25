import random

import pytest

# Made up for the tests: words, personal data and odd texts.
WORDS = "alpha beta gamma delta river stone cloud light paper green water house north quiet early".split()


@pytest.fixture(scope="session")
def made_texts():
    """Random texts with copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=40))
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 120))) + rng.choice(["", ".\n", "\n\n"]) for _ in range(60)]
    texts += texts[:5]
    texts += [t.replace("river", "brook", 1) for t in texts[:20]]
    texts += [f"{t} {passage} {i}" for i, t in enumerate(texts[20:40])]
    texts += [None, "", " ", "\n", "é", "x" * 5000, "ab " * 700, "中文 text", "'s don't we'll  \t!", "a\x00b",
              "<|endoftext|> and <|endoftext|>", "mail a.b@c.example.com now", "10.0.0.1 +1 (212) 555-0100"]
    return texts


@pytest.fixture(scope="session")
def made_docs(spark, made_texts):
    """The texts with keys in another order than the rows, and columns with clashing names."""
    rows = [((7 * i) % 1009, t, "x", 1, i) for i, t in enumerate(made_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int, ranges int")
