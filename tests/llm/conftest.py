"""Made-up documents with the oddities a corpus has."""

from __future__ import annotations

import pytest

#: Columns whose names the operators also use for their own.
SCHEMA = ("doc_id long, text string, lang string, source string, id string, at int, row string, number int, "
          "place int, size int, fp string, doc string, name string")

LONG = "one two three four five six seven eight nine ten eleven twelve. " * 9000

TEXTS = [
    (1, "The cat sat on the mat near the door", "a"), (2, "the CAT sat on the mat near the door", "a"),
    (3, "the cat sat on the mat near the door!", "b"), (4, None, "b"), (5, "", "b"), (6, " \t\n", None),
    (7, "word", "c"), (8, "two words", "c"), (9, "ÄÖÜ straße 東京 naïve 🙂", "c"), (10, "äöü straße 東京 naïve 🙂", "c"),
    (11, LONG, "hot"), (12, LONG + "end", "hot"), (13, LONG, "hot"), (None, "no id at all", "hot"),
    (7, "word", "c"), (7, "word", "c"), (15, "a\x0bb\x1cc d\x85e", "a"), (16, "A\x0bB\x1cC D\x85E", "a"),
    (17, "<|endoftext|> it's 3 o'clock,  don't <|endoftext|><|endoftext|>", None), (18, "\x00\x01 tail ", None),
    *((100 + i, f"copy number {i % 3} of a text", "hot") for i in range(40)),
]


@pytest.fixture(scope="session")
def rows():
    return [(i, t, "en", s, "x", 1, "y", 2, 3, 4, "z", "d", "n") for i, t, s in TEXTS]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower_ascii(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
