"""All turns are made up for the tests, faults included."""

import hashlib
import random

import pytest

from tickertone.llm import conversation_repair
from tickertone.llm.conversation_repair import repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edits string, place string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def conversations(spark, rows):
    """(conv_id, turn, role, text) as a table, with column names that the result uses too."""
    return spark.createDataFrame([(*row, "own", "own") for row in rows], SCHEMA).repartition(3)


def faults_by_hand(turns):
    seen, faults = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest_by_hand(turns):
    """(cost, audit, repaired turns), trying every edit at every turn and keeping the least."""
    def with_inserts(found):
        for _ in range(3):
            for last, (cost, audit, kept) in list(found.items()):
                for new in AFTER[last].replace("s", ""):
                    keep(found, new, (cost + 2, audit + "I", (*kept, (NAMES[new], ""))))
        return found

    def keep(found, last, path):
        if last not in found or path[:2] < found[last][:2]:
            found[last] = path

    found = with_inserts({"": (0, "", ())})
    for (role, text), fault in zip(turns, faults_by_hand(turns)):
        new = {}
        for last, (cost, audit, kept) in found.items():
            keep(new, last, (cost + 3, audit + "D", kept))
            if fault in (None, "truncated"):
                cost += fault is not None
                if role[:1] and role[:1] in AFTER[last]:
                    keep(new, role[:1], (cost, audit + "K", (*kept, (role, text))))
                for other in AFTER[last].replace("s", ""):
                    keep(new, other, (cost + 2, audit + "R", (*kept, (NAMES[other], text))))
        found = with_inserts(new)
    return min(path for last, path in found.items() if last in ("", "a"))


@pytest.mark.parametrize("block_turns", [conversation_repair.BLOCK_TURNS, 1])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    rng = random.Random(5)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "well", " \n", "", "So. ", *(f"Part {i}." for i in range(30))]
    said = {conv: [(rng.choice(roles), rng.choice(texts)) for _ in range(length)]
            for conv, length in enumerate([1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 12, 400])}
    found = repair(conversations(spark, [(conv, turn, *t) for conv, turns in said.items() for turn, t in enumerate(turns)]))
    kept = {conv: [] for conv in said}
    for row in repaired_turns(found).orderBy("place", "at").collect():
        kept[row.conv].append((row.role, row.text))
    reports = {row.conv: row for row in repair_report(found).collect()}
    assert reports.keys() == said.keys()
    for conv, turns in said.items():
        cost, audit, repaired = cheapest_by_hand(turns)
        row, faults = reports[conv], faults_by_hand(turns)
        assert (row.cost, row.audit) == (cost, audit) and kept[conv] == list(repaired)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs) and row.gaps == 0


def test_order_gaps_and_nulls(spark):
    rows = [(1, 7, "assistant", "Fine."), (1, None, "user", "Hello."), (1, 2, "assistant", "Hi."), (1, 4, "user", "And?"),
            (1, 4, "user", "And?"), (2, None, None, None), (None, 1, "user", "Who?"), (None, 2, None, "Me.")]
    reports = {row.conv: row for row in repair_report(repair(conversations(spark, rows))).collect()}
    assert (reports[1].audit, reports[1].gaps, reports[1].duplicate) == ("KKKDK", 3, 1)
    assert (reports[2].audit, reports[2].gaps, reports[2].blank, reports[2].cost) == ("D", 0, 1, 3)
    assert (reports[None].audit, reports[None].illegal) == ("KR", 1)


def test_a_table_without_turns(spark):
    found = repair(conversations(spark, []))
    assert repair_report(found).count() == 0 and repaired_turns(found).count() == 0
