"""Small documents with odd rows, as the text operators may meet them."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, stays string, dropped int, tokens string"


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of invented words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioubdfglmnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]

    def write(seed: int, sentences: int = 6) -> str:
        own = random.Random(seed)
        return "\n".join(" ".join(own.choice(words) for _ in range(own.randint(8, 16))).capitalize() + "." for _ in range(sentences))

    return write


@pytest.fixture(scope="session")
def docs(spark, prose):
    """Documents with null fields, copies, repeated rows, a long text and columns named like the operators' own."""
    long_text = "\n".join(prose(n) for n in range(100, 400))
    rows = [(n, prose(n)) for n in range(12)]
    rows += [(20, prose(1)), (21, prose(2).replace("a", "o", 1)), (22, None), (23, ""), (24, " \n\t\n"), (25, "One word."),
             (26, long_text), (26, long_text), (None, prose(30)), (None, None), (27, prose(3) + "\n" + prose(4).split("\n")[0])]
    full = [(i, t, None if i == 5 else "en", None if i == 6 else f"s{(i or 0) % 3}", None, "x", 1, None) for i, t in rows]
    return spark.createDataFrame(full, DOCS)
