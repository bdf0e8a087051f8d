"""Benchmark passages are found in whole texts, whichever part of the benchmark holds them."""

import pytest
from tests.llm.cases import documents, passage
from tickertone.llm import decontaminate

ITEMS = [("b", passage(20, 40)), ("a", passage(21, 12)), ("short", "Quick, brown fox"), (None, passage(22, 11)),
         ("null", None), ("blank", " .,"), ("a", passage(23, 15))]


@pytest.mark.parametrize("part_chars", [10, 1_000_000])
def test_spans_and_items(spark, part_chars):
    hit = " ".join(ITEMS[0][1].split()[5:20])
    rows = [None, "", f"start {hit.replace("a", "A")}! end", "a quick--brown FOX ran", ITEMS[3][1], passage(30, 100),
            " ".join(ITEMS[0][1].split()[:9]), f"{ITEMS[1][1]} {ITEMS[6][1]}"]
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = decontaminate.find_passages(documents(spark, rows), bench, part_chars=part_chars).collect()
    got = {r.doc_id: ([(s["first"], s["last"]) for s in r.found["spans"]], r.found["items"]) for r in found}
    assert got == {0: ([], []), 1: ([], []), 2: ([(1, 16)], ["b"]), 3: ([(1, 4)], ["short"]), 4: ([(0, 11)], []),
                   5: ([], []), 6: ([], []), 7: ([(0, 27)], ["a"])}


def test_documents_or_spans_go(spark):
    docs = documents(spark, ["clean text", "one quick brown fox two", None])
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert {r.doc_id for r in decontaminate.decontaminate(docs, bench).collect()} == {0, 2}
    cut = decontaminate.decontaminate(docs, bench, whole_documents=False)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "clean text", 1: "one  two", 2: None}
    assert decontaminate.decontaminate(docs, bench.limit(0)).count() == 3
