"""Shards are complete and stable; preference pairs share one prompt."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tests.llm.cases import documents
from tickertone.llm import preferences, sharding


def test_slots_have_no_gaps_and_growth_moves_rows_to_the_new_shard(spark):
    docs = documents(spark, [f"text {i}" for i in range(500)])
    placed = sharding.shuffle_into_shards(docs, F.octet_length("text"), shards=4, bucket_bytes=300).withColumn(
        "grown", sharding.shard_of(F.col("doc_id"), 5)).collect()
    assert sorted(r.doc_id for r in placed) == list(range(500))
    for shard in range(4):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        order = [r.doc_id for r in sorted(own, key=lambda r: r.slot)]
        assert order != sorted(order)
    assert {r.grown for r in placed if r.grown != r.shard} == {4}
    assert sharding.shuffle_into_shards(docs.limit(0), F.octet_length("text")).count() == 0


def test_written_shards_hold_every_record(spark, tmp_path):
    sharding.write_shards(documents(spark), F.coalesce(F.octet_length("text"), F.lit(0)), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == documents(spark).count()


def test_records_are_shuffled_once_on_their_way_to_the_files(spark, tmp_path, monkeypatch, capsys):
    ordered = []
    frame = type(spark.range(0))
    sort = frame.sortWithinPartitions
    monkeypatch.setattr(frame, "sortWithinPartitions", lambda self, *keys: ordered.append(out := sort(self, *keys)) or out)
    sharding.write_shards(documents(spark), F.lit(100), str(tmp_path / "shards"), bucket_bytes=1000)
    capsys.readouterr()
    ordered[-1].explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(shard") == 3 and plan.count("ENSURE_REQUIREMENTS") == 2
    for file in (tmp_path / "shards").rglob("*.parquet"):
        slots = [r.slot for r in spark.read.parquet(str(file)).collect()]
        assert slots == sorted(slots)


def test_common_turns_become_the_prompt(spark):
    # Chat turns made up for the test.
    chosen = [("user", "Hi"), ("assistant", "Hello"), ("user", None), ("assistant", "Yes")]
    rejected = [*chosen[:3], ("assistant", "No"), ("user", "Why?")]
    turns = [(1, side, i, *turn) for side, said in (("chosen", chosen), ("rejected", rejected)) for i, turn in enumerate(said)]
    turns += [turns[0], (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (None, "chosen", 0, "user", "x"),
              (3, "chosen", 0, "assistant", "alone")]
    rows = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string"))
    got = {(r.pair_id, r.part, r.position): (r.rendered, r.trained) for r in rows.collect()}
    assert set(got) == {(1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "chosen", 3), (1, "rejected", 3),
                        (1, "rejected", 4), (2, "prompt", 0), (3, "chosen", 0)}
    assert got[1, "chosen", 3] == ("<|assistant|>\nYes<|end|>\n", True)
    assert not got[1, "prompt", 1][1] and not got[1, "rejected", 4][1]


def test_rows_without_an_id_spread_over_many_buckets(spark):
    # Made up for the test: most rows have no id, so one shard holds nearly everything.
    rows = [(None, f"text {i}") for i in range(2000)] + [(7, "a"), (7, "b"), (8, None), (8, None)]
    records = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.shuffle_into_shards(records, F.lit(100), bucket_bytes=10_000)
    found = placed.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert len({r.shard for r in found if r.doc_id is None}) == 1
    # Small partitions are merged by default, which would hide how rows are dealt out.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = sharding.shuffle_into_shards(records, F.lit(100), bucket_bytes=10_000).groupBy(F.spark_partition_id()).count()
        assert parts.agg(F.max("count")).first()[0] < 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_whole_documents_lie_in_the_shard_files(spark, tmp_path, monkeypatch):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(sharding, "fresh_folder", lambda spark, purpose: str(tmp_path / "shards"))
    placed = {(r.doc_id, r.shard, r.slot) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    held = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard, r.slot) for r in held.collect()} == placed
    assert {(r.doc_id, r.text) for r in held.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
