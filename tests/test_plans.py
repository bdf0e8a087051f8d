"""Plan shape (no Python evaluation, partial top-n, single shuffles, pruning)
and independence from partitioning and the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickertone.plans import catalog, posts


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(catalog.jobs()))
def test_no_python_evaluation(spark, sf0001, name):
    plan = physical_plan(catalog.jobs()[name](spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_digest_limits_before_the_shuffle(spark, sf0001):
    plan = physical_plan(posts.post_digest_backfill(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(posts.tag_mentions(spark, sf0001))
    scan = [line for line in plan.splitlines() if "post_records" in line][0]
    assert "key:" not in scan and "timestampType" not in scan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, posts.post_digest_backfill(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, posts.post_digest_backfill(spark, sf0001).collect()), key=repr)
    assert a == b


def _canonical(df):
    """Rows with instants as epoch microseconds and nested values as UTC JSON."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.to_json(F.struct(F.col(f.name)), {"timeZone": "UTC"}).alias(f.name)
            if f.dataType.typeName() in ("array", "struct", "map")
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


# Co-mention clusters hold no times; leaving them out saves their iterative rounds.
@pytest.mark.parametrize("name", sorted(set(catalog.jobs()) - {"comention_components"}))
def test_results_do_not_depend_on_session_zone(spark, sf0001, name):
    job = catalog.jobs()[name]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = _canonical(job(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        in_local = _canonical(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_local == in_utc


def scan_of(df):
    """The plan with its pushed filters in full."""
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_whole_words_are_tested_after_the_cheap_match(spark):
    from tickertone.operators.mentions import tag_mentions
    posts = spark.createDataFrame([("buy M&M, not M&MX",), ("ace_x",), ("Ace!",), ("place",), (None,)], "text string")
    symbols = spark.createDataFrame([("M&M",), ("ACE",)], "symbol string")
    tagged = tag_mentions(posts, symbols, whole_word=True)
    assert {tuple(r) for r in tagged.collect()} == {("buy M&M, not M&MX", "M&M"), ("Ace!", "ACE")}
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Join Inner" in line).lower()
    assert condition.index("contains(") < condition.index("regexp_like" if "regexp_like" in condition else "rlike")


def test_influence_is_put_together_without_a_broadcast(spark):
    from tickertone.operators.influence import influence
    links = spark.createDataFrame([("a", "b"), ("b", "c")], "account string, reposted string")
    assert "Broadcast" not in influence(links)._jdf.queryExecution().executedPlan().toString()
