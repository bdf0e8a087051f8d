"""Column functions against direct Python implementations on random inputs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickertone.functions.numbers import parse_number
from tickertone.functions.text import clean_text

PIECES = ["http://a.b/c", "https://x", "bit.ly/ab1", "bitxly/q", "RT @user_1: ", "RT @ab ",
          "@handle", "@a", "#tag_1", "#9x", "#big-day", "[link]", "link", "nice", "bank", "kin",
          "VAYU", "m&k", "M&amp;K", "don't", "12.5%", "1,234", "!!", "...", "•", "â", "\\", "#",
          " ", "  ", " ", " ", "　", "\n", "\t", "é", "日本", "🚀", "good", "not",
          "bad", "never", "no", "flat", "_", "-", "(x)", "$", "~"]

def random_texts(n: int, seed: int):
    rng = random.Random(seed)
    return [("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))),) for _ in range(n)]


@pytest.mark.parametrize("text,clean", [
    ("see http://a.b/c now", "see  now"),
    ("bit.ly/ab1 VAYU up", " VAYU up"),
    ("RT @user_1: good", "  good"),
    ("ask @handle today", "ask  today"),
    ("#tag_1 rose", "  rose"),
    ("up 12.5% (x)", "up     x "),
    ("don't!!", "don t "),
    ("#bigday wins", " wins"),
])
def test_clean_text_by_hand(spark, text, clean):
    assert spark.createDataFrame([(text,)], "t string").select(clean_text(F.col("t"))).first()[0] == clean


def test_cleaned_text_holds_no_links_handles_or_digits(spark):
    cleaned = spark.createDataFrame(random_texts(3000, 7), "t string").select(clean_text(F.col("t")).alias("c"))
    assert cleaned.where(F.col("c").rlike(r"http\S|[0-9]|[!$%&'()*,./:;?@]")).count() == 0


LEX = {"good": 70, "bad": -70, "flat": 0, "nice": 40}


def reference_polarity(clean: str) -> float:
    toks = clean.lower().split()
    units = []
    for i, tok in enumerate(toks):
        if tok in LEX:
            neg = i > 0 and toks[i - 1] in ("no", "not", "never")
            units.append(-LEX[tok] if neg else 2 * LEX[tok])
    return 0.0 if not units else sum(units) / (200.0 * len(units))


def test_numbers_match_python(spark):
    rng = random.Random(3)
    alphabet = "0123456789,.-+ e"
    texts = [("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))),) for _ in range(3000)]
    got = spark.createDataFrame(texts, "t string").select("t", parse_number("t").alias("v")).collect()
    pattern = re.compile(r"-?[0-9,]*[0-9][0-9,]*(\.[0-9]+)?")
    for r in got:
        want = float(r["t"].replace(",", "")) if pattern.fullmatch(r["t"]) else None
        assert r["v"] == want, r["t"]
