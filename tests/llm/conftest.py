"""Small document tables with odd rows; all of their texts are made up for the tests."""

import pytest

from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, found string, size string, score string, component_id string, copies string"


def rows_of(texts):
    return [(i, t, "en", ("a", "b", None)[(i or 0) % 3], None, "x", "y", "z", "w", "v") for i, t in texts]


@pytest.fixture(scope="session")
def make_docs(spark):
    return lambda texts: spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    prose = " ".join(f"word{i}" for i in range(60))
    return [
        (1, prose), (2, prose), (2, prose), (3, prose.replace("word7 ", "other ")), (4, None), (5, ""), (6, " \n\t"), (7, "Two words"),
        (8, "two WORDS"), (9, "é 漢字 🙂 naïve " * 3), (None, "no id here"), (10, "x" * 300_000), (11, "long text " * 60_000),
        (12, "mail a.b@c.de or 10.0.0.1, card 4111 1111 1111 1111, call +1 (555) 010-2030"), (13, "<|endoftext|>  two  spaces \x00"),
    ]
