import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests, with nulls, empty and repeated ones, and columns whose names operators use inside."""
    import random

    rng = random.Random(3)
    words = ["alpha", "Beta,", "gamma", "delta.", "eps", "zeta", "eta", "theta", "iota", "Kappa"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    base = [text(n) for n in (3, 12, 60, 200, 400)]
    shared = text(30)
    near = base[3].split()
    near[100] = "changed"
    rows = [*base, None, "", "  \n", base[2], base[2], " ".join(near), f"{text(20)} {shared} {text(9)}", f"{shared}  {text(40)}", "!!!"]
    source = [None, "a", "b", "c"]
    return spark.createDataFrame(
        [(i, t, source[i % 4], "en", "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, source string, lang string, words string, size int"
    ).persist()


@pytest.fixture(scope="session")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}
