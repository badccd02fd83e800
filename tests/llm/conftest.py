import random

import pytest

WORDS = ("the of and to river stone quiet lamp garden seven winter paper copper bridge yellow window "
         "forest letter silver market thunder pocket marble engine violet harbour").split()
SCHEMA = "doc_id bigint, text string, digest string, key bigint, n bigint"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "ly"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: copies, near copies, shared passages and lines, and odd ones."""
    rng = random.Random(7)
    base, passage = sentence(rng, 160), sentence(rng, 60)
    out = {i: sentence(rng, rng.randrange(1, 120)) for i in range(1, 41)}
    for i in range(41, 53):
        words = base.split()
        for _ in range(i % 6):
            words[rng.randrange(160)] = f"édit{rng.randrange(999)}"
        out[i] = " ".join(words)
    for i in range(53, 60):
        out[i] = f"{sentence(rng, 15)}\n  {passage.upper() if i % 2 else passage}\t\n{sentence(rng, 9)}\nshared closing line"
    out |= {60: None, 61: "", 62: " \n\t\n", 63: "one", 64: "one", 65: "a a a a a a a a a a a a a a a a a a a a a a",
            66: "x" * 3000, 67: "x" * 3000 + "y", 68: "漢字 \U0001f600 [INST] </s> \x1a", 69: out[41], 70: sentence(rng, 9000)}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", 5, 6) for i, t in texts.items()], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
