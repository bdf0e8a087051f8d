"""Removed passages equal those of a byte-by-byte comparison."""

from tests.llm.cases import documents, passage, texts
from tickertone.llm import repeated_spans


def expected(rows):
    seen, out = set(), {}
    for number, text in enumerate(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        for at, window in enumerate(windows):
            if window in seen:
                gone[at:at + 50] = b"\1" * 50
        seen.update(windows)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out[number] = (len(raw), bytes(b for b, g in zip(raw, gone) if not g), sum(gone), runs)
    return out


def test_equals_comparison_of_all_bytes(spark):
    cut = repeated_spans.remove_repeats(documents(spark)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in cut} == expected(texts())


def test_no_task_compares_a_crowded_anchor_alone(spark, monkeypatch):
    line = passage(50, 15)
    rows = texts() + [f"{passage(100 + i % 40, 12)} {line} {passage(200 + i % 30, 12)}" for i in range(120)]
    monkeypatch.setattr(repeated_spans, "CROWDED_BYTES", 1_000)
    compare = repeated_spans._repeated

    def bounded(batches):
        """Fails if more bytes around one anchor come than a task may hold."""
        sizes = {}

        def watched():
            for batch in batches:
                for anchor, text in zip(batch.column("anchor").to_pylist(), batch.column("bytes").to_pylist()):
                    sizes[anchor] = sizes.get(anchor, 0) + len(text or b"")
                    assert sizes[anchor] <= 1_000
                yield batch
        return compare(watched())

    monkeypatch.setattr(repeated_spans, "_repeated", bounded)
    cut = repeated_spans.remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in cut} == expected(rows)


def test_no_documents(spark):
    assert repeated_spans.remove_repeats(documents(spark).limit(0)).count() == 0
