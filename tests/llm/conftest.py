"""Documents made up for the tests: ordinary invented prose, copies of it, and odd rows."""

from __future__ import annotations

import random
import re

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, block string, row string"


def split(text: str | None) -> list[str]:
    """The plain form of the word rule: no ASCII white space, A-Z lowered."""
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(k, prose(rng.randint(5, 150))) for k in range(60)]
    near = rows[3][1].split() + prose(60).split()
    rows += [(60, " ".join(near)), (61, " ".join([*near[:-1], "changed"])), (62, " ".join(near)), (63, " ".join(near).upper())]
    shared = prose(40)  # a passage in several documents, and twice in one
    rows += [(64 + k, f"{prose(30)}\n{shared}\n{prose(20)}") for k in range(4)] + [(68, f"{shared} {prose(9)} {shared}")]
    rows += [(70, None), (71, ""), (72, " \t\n "), (73, "one"), (74, "one two"), (75, "a" * 700), (76, "é" * 90), (77, "日本 語 ²³ <|x|>")]
    rows += [(78, "same line here\n" * 40), (79, prose(20_000)), (80, "ends in spaces  "), (81, "a\x0bb\x0cc\r\nd")]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """``texts`` with further columns, some named like columns that operators make."""
    rows = [(k, t, None if k % 11 == 0 else "en", "s", len(t or ""), "x", None, "y") for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
