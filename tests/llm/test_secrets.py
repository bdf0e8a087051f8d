"""Secret scans; every credential here is made up for the tests."""

import re
import time
import tracemalloc

import pyarrow as pa
from tests.llm.cases import documents
from tickertone.llm import secrets

KEY = "AKIA" + "ABCDEFGH12345678"
ROWS = [f"id {KEY} x", 'Password: "hunter2hunter2"', "secret:token:abcdefgh", "é token = short", "f" * 30, None, "",
        f"id {KEY} x", "api_key='zzzzzz' " + "0a" * 12]


def spans(df):
    return {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.secrets] for r in df.collect()}


def test_kinds_and_places(spark):
    docs = documents(spark, ROWS)
    ledger = secrets.scan_new_blobs(docs)
    assert spans(secrets.findings(docs, ledger)) == {
        0: [("access", 3, 23)], 1: [("assign", 0, 25)], 2: [], 3: [], 4: [("hex", 0, 30)], 5: [], 6: [],
        7: [("access", 3, 23)], 8: [("assign", 0, 15), ("hex", 17, 41)]}


def test_only_unseen_pairs_are_scanned(spark):
    first = secrets.scan_new_blobs(documents(spark, ROWS[:4]), versions=("basic-1",)).cache()
    assert first.count() == 4
    more = secrets.scan_new_blobs(documents(spark, ROWS), first)
    blobs = len({text or "" for text in ROWS})
    assert more.count() == 2 * blobs - 4
    assert secrets.scan_new_blobs(documents(spark, ROWS), first.unionByName(more)).count() == 0


def test_masked_text_keeps_rows_and_columns(spark):
    docs = documents(spark, ROWS)
    masked = secrets.redact(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: r.text for r in masked.collect()}
    assert len(got) == len(ROWS) and got[0] == "id <access> x" and got[5] is None and got[3] == ROWS[3]


def test_texts_without_copies_or_secrets_stay_where_they_are(spark, capsys):
    docs = documents(spark, ROWS)
    ledger = secrets.scan_new_blobs(docs)
    for rows in (ledger, secrets.findings(docs, ledger.localCheckpoint())):
        capsys.readouterr()
        rows.explain()
        lines = capsys.readouterr().out.split("Union", 1)[1].splitlines()[1:]
        first = lines[:next(i for i, line in enumerate(lines) if line.lstrip().startswith("+-"))]
        assert first and not any("Exchange hashpartitioning(" in line and "text#" in line for line in first)
        kept = "\n".join(line for line in first if "Exchange" in line or "Join" in line)
        assert "BroadcastHashJoin" in kept and "SortMergeJoin" not in kept and "ShuffledHashJoin" not in kept


def test_web_tokens_are_found_in_one_pass():
    pattern, group, least = secrets.RULES["keys-1"]["jwt"]
    search = secrets._searcher(pattern, group, least)
    body = "abcDEF-123_" * 2
    texts = [f"x {head}eyJ{body}.eyJ{body}.{body} y" for head in ("", "glued_", "eyJ", "a.", "eyJ.")] + ["eyJ.eyJa.b", f"eyJ{body}.x.eyJ{body}.eyJ{body}.{body}"]
    plain = re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
    for text in texts:
        assert list(search(text)) == [m.span() for m in plain.finditer(text) if m.end() - m.start() >= least]
    start = time.process_time()
    assert not list(search("eyJ" * 350_000))
    assert time.process_time() - start < 1


def test_python_holds_few_texts_at_a_time():
    texts = pa.array([None, *[f"é {i} " * 1000 for i in range(1000)], f"id {KEY} x"])
    asked = pa.array([["basic-1"]] * len(texts))
    tracemalloc.start()
    try:
        found = next(secrets._scan(iter([(texts.fill_null(""), asked)])))
        spans = pa.array([row[0]["spans"] for row in found.to_pylist()], secrets._FOUND_ARROW.value_type.field("spans").type)
        masked = secrets.mask_spans(texts, spans)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert masked[:-1].equals(texts[:-1]) and masked[-1].as_py() == "id <access> x"
    assert peak < texts.nbytes / 4
