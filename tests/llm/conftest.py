import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, Kept string, digest string"


def invented(n: int, seed: int) -> str:
    """``n`` made-up words."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(n))


#: NULL and empty texts, white space, a repeated row, a row without an id and a long text.
ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "two words"), (904, "two words"), (None, "a row without an id"), (905, invented(20_000, 1))]


@pytest.fixture
def make_docs(spark):
    def make(rows):
        """Documents with two more columns, whose names operators use themselves."""
        return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, "web", len(t or ""), "x", "y") for i, t in rows], COLUMNS)

    return make
