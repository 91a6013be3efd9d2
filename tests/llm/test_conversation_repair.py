"""Conversation repair against a search over all edit strings. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from stationcounts.llm import conversation_repair as repair

TEXTS = ["Fine.", "Well then!", "cut off", "", " \t", "Why?", "Fine."]


def cheapest(rows):
    """The cheapest edits of (role, text) rows, least as a string, by trying all of them."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = []

    def grow(i, cost, edits, out, inserted):
        if best and cost > best[0][0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
            found = (cost, edits, "\n".join(f"{r}:{t}" for r, t in out))
            best[:] = [min([found, *best])]
        if inserted < 2:
            for role in ("user", "assistant"):
                grow(i, cost + 5, edits + "I", out + [(role, "")], inserted + 1)
        if i == len(rows):
            return
        role, text = rows[i]
        grow(i + 1, cost + 2, edits + "D", out, inserted)
        if faults[i] not in ("blank", "duplicate"):
            extra = 5 * (faults[i] == "truncated")
            grow(i + 1, cost + extra, edits + "K", out + [(role, text)], inserted)
            for new in ("user", "assistant"):
                grow(i + 1, cost + extra + 1, edits + "R", out + [(new, text)], inserted)

    grow(0, 0, "", [], 0)
    return best[0], faults


@pytest.fixture(scope="module")
def talks():
    pick = random.Random(5)
    return {k: [(pick.choice(["user", "user", "assistant", "assistant", "system", "tool"]),
                 pick.choice(TEXTS) + pick.choice(["", "", "A."]) * (k % 3))
                for _ in range(pick.randint(1, 5))] for k in range(120)}


def test_edits_are_the_cheapest_and_least_as_text(spark, talks):
    rows = [(k, i, role, text, "x") for k, talk in talks.items()
            for i, (role, text) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    edits = repair.repair_conversations(df.repartition(5), flush=3)
    found = {r.conv_id: r for r in repair.repair_report(edits).collect()}
    assert found.keys() == talks.keys()
    for k, talk in talks.items():
        (cost, audit, text), faults = cheapest(talk)
        r = found[k]
        assert (r.cost, r.audit) == (cost, audit), (talk, r)
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == 0
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au")
                                for a, b in itertools.pairwise(talk))


def test_a_conversation_cut_over_many_tasks_is_repaired_as_a_whole(spark):
    pick = random.Random(2)
    rows = [("long", i, pick.choice(["user", "user", "assistant", "system"]),
             f"Turn {i}" + pick.choice([".", ".", ""])) for i in range(4000)]
    rows += [(name, i, "user", f"{i}?") for name in ("a", "z") for i in range(5)]
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = []
        for parts in (7, 1):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            edits = repair.repair_conversations(df)
            if parts == 7:
                assert edits.where("conv_id = 'long'").select("piece").distinct().count() > 3
            found.append(sorted(map(tuple, repair.repair_report(edits).collect())))
        assert found[0] == found[1]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_decided_edits_leave_the_tree():
    search, held, taken = repair.Search(), 0, 0
    for i in range(20000):
        taken += len(search.push("ua"[i % 2], None))
        held = max(held, i + 1 - taken)
    assert held < 10


def test_odd_rows_are_defined(spark):
    rows = [(1, None, None, None), (1, None, "user", "Late?"), (1, 5, "assistant", "Yes. "),
            (1, 5, "assistant", "Yes. "), (2, 1, "", "No role."), (None, 1, "user", "Lost."),
            (3, 1, "user", "x" * 300_000 + " " * 300_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in repair.repair_report(repair.repair_conversations(df)).collect()}
    assert {k: (r.audit, r.cost, r.gaps, r.blank, r.duplicate, r.truncated)
            for k, r in found.items()} == {
        1: ("DKKD", 4, 0, 1, 1, 0), 2: ("D", 2, 0, 0, 0, 0), 3: ("D", 2, 0, 0, 0, 1)}
    assert repair.repair_report(repair.repair_conversations(df.where(F.lit(False)))).count() == 0
