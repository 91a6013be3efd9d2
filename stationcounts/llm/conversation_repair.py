"""Conversation structure repair: the cheapest edits that make turns alternate properly.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each row is kept, given another role, or deleted, and empty turns may be put in
between. The cheapest edits are found by a Viterbi search over the four states of that pattern.
Its backpointers form a tree whose nodes count their children. As soon as one branch is left
under the oldest node, the edits on it are final and leave the tree, so a task holds only what
is still undecided.

Edits are compared as text where costs are equal. An inserted turn is written before the row
that it precedes, so every path has one entry for each row, no entry begins another one, and two
paths differ before either ends. The order among the survivors is therefore carried from row to
row, and it equals a comparison of their complete undecided parts.

Rows are sorted over the whole table, so that a very long conversation spreads over many tasks.
For its pieces, a first pass finds the costs between all states at both ends; the states at the
seams follow from these small tables, and a second pass edits every piece on its own.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcounts.session import checkpoint_root

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: What a conversation ending in each state still costs: a last user turn gets an answer.
END = {START: 0, USER: INSERT, ASSISTANT: 0}
#: SLACK[a][b]: the most that a path in state a pays beyond a path in state b for the rest of any
#: conversation. A survivor that is worse by more than this can't win or tie any more.
SLACK = ((0, 0, 5, 0), (math.inf, 0, 5, math.inf), (7, 5, 0, 5), (2, 0, 5, 0))

EDITS = ("conv_id {id}, piece int, step long, edit string, fault string, turn {turn}, "
         "role string, new_role string, text string")


def _moves(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """The edits of one row from ``state``, each with its cost and the state it leads to."""
    yield "D", DELETE, state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault else 0
    due = ASSISTANT if state == USER else USER
    after = USER if due == ASSISTANT else ASSISTANT
    fits = {"u": USER, "a": ASSISTANT}.get(initial)
    if fits == due:
        yield "K", extra, due
    elif initial == "s" and state == START:
        yield "K", extra, SYSTEM
    if fits == after:
        yield "IK", INSERT + extra, after
    yield "R", REROLE + extra, due
    yield "IR", INSERT + REROLE + extra, after


class Node:
    """One edit on a path; ``children`` holds the edits that follow it on surviving paths."""

    __slots__ = ("parent", "edit", "state", "row", "children")

    def __init__(self, parent, edit, state, row):
        self.parent, self.edit, self.state, self.row = parent, edit, state, row
        self.children = []


class Search:
    """The Viterbi search over one conversation, or over a piece of it from a given state."""

    def __init__(self, entry: int = START):
        self.root = Node(None, "", entry, None)
        self.tips = [(0, self.root)]  # cost and last edit, in the order of the paths as text

    def push(self, initial: str, fault: str | None, row: object = None) -> list[Node]:
        """Takes the next row and returns the edits that are decided by it, in order."""
        best: dict[int, tuple] = {}
        for rank, (cost, tip) in enumerate(self.tips):
            for edit, price, state in _moves(tip.state, initial, fault):
                found = (cost + price, rank, edit)
                if state not in best or found < best[state]:
                    best[state] = found
        alive = {s: x for s, x in best.items()
                 if all(y[0] + SLACK[t][s] >= x[0] for t, y in best.items())}
        old, self.tips = self.tips, []
        for state, (cost, rank, edit) in sorted(alive.items(), key=lambda x: x[1][1:]):
            parent = old[rank][1]
            node = Node(parent, edit, state, row)
            parent.children.append(node)
            self.tips.append((cost, node))
        for _, node in old:
            self._drop(node)
        return self._decided()

    def _drop(self, node: Node) -> None:
        while not node.children and node is not self.root:
            node.parent.children.remove(node)
            node = node.parent

    def _decided(self) -> list[Node]:
        found = []
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            found.append(self.root)
        return found

    def finish(self, leave: int | None = None) -> tuple[list[Node], bool]:
        """The remaining edits, and whether an answer is added at the end.

        ``leave`` is the state that a piece must end in; a whole conversation ends in the
        cheapest way.
        """
        if leave is None:
            _, _, tip = min((cost + END[tip.state], rank, tip) for rank, (cost, tip)
                            in enumerate(self.tips) if tip.state in END)
        else:
            tip = next(tip for _, tip in self.tips if tip.state == leave)
        last = leave is None and tip.state == USER
        rest = []
        while tip is not self.root:
            rest.append(tip)
            tip = tip.parent
        return rest[::-1], last


def _ordered(turns: DataFrame) -> DataFrame:
    """Rows with their fault, sorted over the whole table and stored; equal rows are counted."""
    rows = (turns.where("conv_id IS NOT NULL").select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
            .withColumns({"digest": F.sha2("text", 256), "dated": F.col("turn").isNotNull()}))
    # A row's first occurrence is joined by all of its keys, so no frequent text is a hot key.
    place = F.struct("dated", "turn")
    first = (rows.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("at"))
             .select(F.struct("conv_id", "role", "digest", "at").alias("first")))
    seen = F.struct("conv_id", "role", "digest", place.alias("at"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    keys = ["conv_id", "dated", "turn", "role", "digest"]
    checkpoint_root(turns.sparkSession)
    return (rows.join(first, seen == F.col("first"), "left").withColumn("fault", fault)
            .repartitionByRange(*keys).sortWithinPartitions(*keys)
            .select("conv_id", "turn", "role", "text", "fault", "copies").checkpoint())


def _faults(fault: str | None, copies: int) -> Iterator[str | None]:
    """The fault of a row and of its exact copies."""
    yield fault
    for _ in range(copies - 1):
        yield "blank" if fault == "blank" else "duplicate"


def _seams(ordered: DataFrame) -> dict:
    """(conversation, task) -> the states that a piece starts and ends in, where one is cut.

    At most two pieces for each task reach the driver, with 16 costs each.
    """
    part = F.spark_partition_id()
    ends = (ordered.groupBy(part.alias("part")).agg(F.min("conv_id"), F.max("conv_id"))
            .orderBy("part").collect())
    cut = {a[2] for a, b in zip(ends, ends[1:]) if a[2] == b[1]}
    if not cut:
        return {}
    kind = ordered.schema["conv_id"].dataType
    rows = ordered.where(F.col("conv_id").isin(list(cut)))

    def costs(batches):
        found = {}
        for batch in batches:
            for conv, role, fault, copies in zip(*(c.to_pylist() for c in batch.columns)):
                searches = found.setdefault(conv, [Search(s) for s in range(4)])
                for kind in _faults(fault, copies):
                    for search in searches:
                        search.push(role[:1], kind)
        here = TaskContext.get().partitionId()
        for conv, searches in found.items():
            table = [[(cost, rank, tip.state) for rank, (cost, tip) in enumerate(s.tips)]
                     for s in searches]
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv], batch.schema.field(0).type),
                "part": pa.array([here], pa.int32()), "costs": [json.dumps(table)]})

    pieces: dict = {}
    found = rows.select("conv_id", "role", "fault", "copies").mapInArrow(
        costs, f"conv_id {kind.simpleString()}, part int, costs string")
    for row in found.orderBy("part").collect():
        pieces.setdefault(row.conv_id, []).append((row.part, json.loads(row.costs)))
    plan = {}
    for conv, parts in pieces.items():
        rest, choices = [END.get(s, math.inf) for s in range(4)], []
        for _, table in reversed(parts):
            best = [min((cost + rest[t], rank, t) for cost, rank, t in exits) for exits in table]
            choices.append(best)
            rest = [b[0] for b in best]
        state = START
        for (part, _), best in zip(parts, reversed(choices)):
            plan[conv, part] = (state, best[state][2])
            state = best[state][2]
        plan[conv, parts[-1][0]] = (plan[conv, parts[-1][0]][0], None)
    return plan


def repair_conversations(turns: DataFrame, flush: int = 4096) -> DataFrame:
    """The edits that repair every conversation of ``turns``, one row each.

    Reads conv_id, turn, role and text; other columns are ignored. Rows are taken by turn, those
    without a turn first, equal turns by role and text. A row's fault is ``blank`` (no text),
    ``duplicate`` (role and text stood before) or ``truncated`` (no final mark); null texts and
    roles count as empty, rows without a conv_id belong to no conversation and are left out, and a role's first letter decides where it fits. Blank and duplicate
    rows are always deleted.

    ``edit`` is Keep, Rerole, Delete or Insert by its initial. By conv_id, ``piece`` and ``step``
    the rows give the order. ``role`` is null for inserted turns, ``new_role`` for deleted ones.
    A conversation whose rows are all deleted has only such edits; an empty table gives none.
    """
    ordered = _ordered(turns)
    plan = _seams(ordered)
    types = {k: ordered.schema[k].dataType.simpleString() for k in ("conv_id", "turn")}
    ddl = EDITS.format(id=types["conv_id"], turn=types["turn"])
    names = [part.split()[0] for part in ddl.split(", ")]

    def run(batches):
        here = TaskContext.get().partitionId()
        out, search, conv, leave, step = [], None, None, None, 0
        kinds = None

        def write(nodes, last=False):
            nonlocal step
            for node in nodes:
                turn, role, text, fault = node.row
                for edit in node.edit:
                    if edit == "I":
                        before = "assistant" if node.state == USER else "user"
                        out.append((conv, here, step, "I", None, None, None, before, ""))
                    else:
                        new = {"K": role, "D": None}.get(
                            edit, "user" if node.state == USER else "assistant")
                        out.append((conv, here, step, edit, fault, turn, role, new, text))
                    step += 1
            if last:
                out.append((conv, here, step, "I", None, None, None, "assistant", ""))

        def batch_of(rows):
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, columns)], names)

        for batch in batches:
            kinds = {"conv_id": batch.schema.field("conv_id").type, "piece": pa.int32(),
                     "step": pa.int64(), "turn": batch.schema.field("turn").type}
            for key, turn, role, text, fault, copies in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if search is None or key != conv:
                    if search:
                        write(*search.finish(leave))
                    entry, leave = plan.get((key, here), (START, None))
                    search, conv, step = Search(entry), key, 0
                for kind in _faults(fault, copies):
                    write(search.push(role[:1], kind, (turn, role, text, kind)))
                    if len(out) >= flush:
                        yield batch_of(out)
                        out.clear()
        if search:
            write(*search.finish(leave))
        if out:
            yield batch_of(out)

    return ordered.mapInArrow(run, ddl)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation: faults, cost, edits as a string, digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and last one, ``illegal`` adjacent
    rows whose roles don't follow each other, both before the repair. The digest is the SHA-256
    of the repaired turns as ``role:text``, joined by newlines. Rows are read in order and none
    is held, however long a conversation is.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def run(batches):
        out, conv, now = [], None, None

        def close():
            n, sha, marks = now["n"], now["sha"], now["edits"]
            if now["turn"] is not None:
                n["gaps"] = now["turn"] - now["low"] + 1 - now["turns"]
            out.append((conv, *(n[c] for c in counts), "".join(marks), sha.hexdigest()))

        for batch in batches:
            for key, edit, fault, turn, role, new, text in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if now is None or key != conv:
                    if now:
                        close()
                    conv, now = key, {"n": dict.fromkeys(counts, 0), "sha": hashlib.sha256(),
                                      "edits": [], "turn": None, "low": None, "turns": 0,
                                      "before": None, "lines": 0}
                n = now["n"]
                now["edits"].append(edit)
                n["cost"] += price[edit]
                if edit != "I":
                    if fault:
                        n[fault] += 1
                    if fault == "truncated" and edit != "D":
                        n["cost"] += TRUNCATED
                    if now["before"] is not None:
                        n["illegal"] += now["before"] + role[:1] not in ("su", "ua", "au")
                    now["before"] = role[:1]
                    if turn is not None and turn != now["turn"]:
                        now["low"] = turn if now["low"] is None else now["low"]
                        now["turn"], now["turns"] = turn, now["turns"] + 1
                if new is not None:
                    line = "\n" * (now["lines"] > 0) + f"{new}:{text}"
                    now["sha"].update(line.encode())
                    now["lines"] += 1
            if len(out) >= 1024:
                yield table(out, batch)
                out.clear()
        if now:
            close()
            yield table(out, batch)

    def table(rows, batch):
        kinds = [batch.schema.field(0).type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
            ["conv_id", *counts, "audit", "repaired_sha256"])

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step")
            .select("conv_id", "edit", "fault", "turn", "role", "new_role", "text")
            .mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in counts)
                        + ", audit string, repaired_sha256 string"))
