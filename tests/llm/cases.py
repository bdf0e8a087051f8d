"""Small documents for the corpus operators, odd ones included.

All texts are made up for the tests; the credentials in them are invented.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, lang string, secrets string"


def passage(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(words))


def texts() -> list[str | None]:
    """Null, empty, blank, tiny, very long, equal, nearly equal and unrelated texts."""
    base = passage(1, 120)
    words = base.split()
    near = [" ".join([*words[:at], "changed", *words[at + 1:]]) for at in (3, 40, 80, 118)]
    far = [" ".join(w if i % 9 else "other" for i, w in enumerate(words))]
    shared = passage(2, 30)
    return [None, "", " \n\t", "one", "One", "two words", base, base, base.upper(), *near, *far,
            f"{passage(3, 50)} {shared} {passage(4, 50)}", f"{passage(5, 20)}\n{shared}", shared,
            passage(6, 20_000), "aaaa " * 300, None, "", "　x y 1½ don't 😀"]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """The texts as documents, over a few partitions, with a column name that operators use too."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, text, f"host{i % 3}", None if i % 5 == 0 else "en", "own")
                                  for i, text in enumerate(rows)], SCHEMA).repartition(3)
