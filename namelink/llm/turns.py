"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has the roles system (at most once, first), then user and
assistant in turn, and ends with assistant.  Every turn is kept, given another role or
deleted, and empty turns may be inserted.  Blank and repeated turns are deleted.

The edits are found by a Viterbi search over four states (what the repaired part ends
with).  Its surviving paths form a tree of backpointers.  A node counts the nodes that
lead on from it; one without any is cut.  Once all survivors share an ancestor, the edits
up to it are certain and leave the tree, so memory holds only what is still open.  Equally
cheap paths are compared by all their open edits.

Long conversations are cut into blocks.  A first pass gives the costs of a block between
all states, these are chained for each conversation, and a second pass searches every
block between the two states that it then has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.common import saved, ship_package

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired part ends with
ENDS = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert before it can end
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
DETOUR = COST[INSERT] + COST[DELETE]  # at most what it costs to go on from one state like from another
BLOCK = 4096  # turns
SPACE = r"[\x20\x09-\x0D]"


def after(state: int) -> int:
    """The role that may follow, but for a first system turn."""
    return ASSISTANT if state == USER else USER


def steps(state: int, role: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """Ways to go on from ``state`` with a turn: the next state, the edits and their cost.

    Turns are inserted right before one that stays.  Before a deleted turn they would
    cost the same and only make the edits greater in order.
    """
    yield state, DELETE, COST[DELETE]
    if fault in ("blank", "duplicate"):
        return
    extra = int(fault == "truncated")
    if state == NOTHING and role[:1] == "s":
        yield SYSTEM, KEEP, extra
    for edits in ("", INSERT):
        then = after(after(state)) if edits else after(state)
        edit = KEEP if role[:1] == NAMES[then][0] else REROLE
        yield then, edits + edit, len(edits) * COST[INSERT] + COST[edit] + extra


class Node:
    """Edits of one turn on a surviving path."""

    __slots__ = ("parent", "edits", "state", "depth", "children")

    def __init__(self, parent: Node | None, edits: str, state: int):
        self.parent, self.edits, self.state = parent, edits, state
        self.depth = parent.depth + 1 if parent else 0
        self.children: set[Node] = set()


def first_path(a: Node, b: Node) -> bool:
    """Whether the edits on the path to ``a`` come before those to ``b``, which has as many turns."""
    left, right = [], []
    while a is not b:
        left.append(a.edits)
        right.append(b.edits)
        a, b = a.parent, b.parent
    return "".join(reversed(left)) < "".join(reversed(right))


class Survivors:
    """The cheapest path from ``start`` to every state, without paths that can't win any more."""

    def __init__(self, start: int):
        self.root = Node(None, "", start)
        self.front = {start: (0, self.root)}

    def turn(self, role: str, fault: str | None) -> None:
        best: dict[int, tuple[int, Node]] = {}
        for state, (cost, node) in self.front.items():
            for then, edits, more in steps(state, role, fault):
                new, old = Node(node, edits, then), best.get(then)
                if old is None or cost + more < old[0] or (cost + more == old[0] and first_path(new, old[1])):
                    best[then] = cost + more, new
        least = min(cost for cost, _ in best.values())
        best = {state: (cost, node) for state, (cost, node) in best.items() if cost <= least + DETOUR}
        for _, node in best.values():
            node.parent.children.add(node)
        for _, node in self.front.values():
            while not node.children and node.parent:
                node.parent.children.discard(node)
                node = node.parent
        self.front = best

    def certain(self) -> Iterator[tuple[str, int]]:
        """Edits and states of the turns on which all survivors agree; they leave the tree."""
        while len(self.root.children) == 1:
            (self.root,) = self.root.children
            self.root.parent = None
            yield self.root.edits, self.root.state

    def finish(self, state: int) -> Iterator[tuple[str, int]]:
        """The open edits of the path to ``state``."""
        node, path = self.front[state][1], []
        while node is not self.root:
            path.append((node.edits, node.state))
            node = node.parent
        return reversed(path)

    def ordered(self) -> dict[int, tuple[int, int]]:
        """For each state: the cost of its path, and the place of the path's edits among the others'."""
        paths = {state: node for state, (_, node) in self.front.items()}
        return {a: (self.front[a][0], sum(first_path(paths[b], paths[a]) for b in paths if b != a)) for a in paths}


def chained(blocks: list[list[dict[int, tuple[int, int]]]]) -> list[tuple[int, int]]:
    """The first and last state of each block on the cheapest path through all of them.

    ``blocks[k][i]`` says what block ``k`` costs from state ``i`` to each other, and how its
    edits compare.  Two different paths differ within the turns that both have seen,
    so their order holds whatever follows.
    """
    front, back = {NOTHING: (0, 0)}, []
    for block in blocks:
        best: dict[int, tuple[int, int, int, int]] = {}
        for i, (cost, place) in front.items():
            for j, (more, inner) in block[i].items():
                best[j] = min(best.get(j, (float("inf"),)), (cost + more, place, inner, i))
        order = sorted(best, key=lambda j: best[j][1:3])
        front = {j: (best[j][0], order.index(j)) for j in best}
        back.append({j: best[j][3] for j in best})
    state, path = cheapest_end(front), []
    for links in reversed(back):
        path.append((links[state], state))
        state = links[state]
    return path[::-1]


def cheapest_end(front: dict[int, tuple[int, int]]) -> int:
    """The state to end in, with the turns to insert after it."""
    return min(front, key=lambda j: (front[j][0] + COST[INSERT] * ENDS[j], front[j][1]))


def runs(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Neighbouring rows that are equal in ``names``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=itemgetter(*names))


def batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``."""
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in their order, with ``place``, ``block`` and the first ``fault`` of each.

    Equal turns (same conversation, number, role and text) become one row with their
    number in ``copies``.  ``place`` grows along each conversation.
    """
    whole = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    ordered = whole.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())
    ordered = saved(ordered, "ordered-turns")
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("new").isNull(), "duplicate")
        .when(~text.rlike(rf"[.!?]{SPACE}*\z"), "truncated")
    )
    rows = ordered.join(firsts, "place", "left").withColumn("fault", fault).drop("new")
    return rows.withColumn("block", F.expr(f"place div {BLOCK}"))


def block_ends(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``block``, ``first`` and ``last`` state of the blocks of conversations that have several."""
    several = rows.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    same = rows["conv_id"].eqNullSafe(several["conv_id"])
    parts = rows.join(several, same, "left_semi").select("conv_id", "block", "place", "role", "fault", "copies")
    costs_schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.int64()))])
    ends_schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for (conv_id, block), turns in runs(batches, "conv_id", "block"):
                tables = [Survivors(state) for state in range(4)]
                for turn in turns:
                    for table in tables:
                        table.turn(turn["role"], turn["fault"])
                flat = [x for i, table in enumerate(tables) for j, pair in table.ordered().items() for x in (i, j, *pair)]
                yield conv_id, block, flat

        return batched(each(), costs_schema)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conv_id, blocks in runs(batches, "conv_id"):
                names, tables = [], []
                for row in blocks:
                    table: list[dict] = [{} for _ in range(4)]
                    flat = row["costs"]
                    for i, j, cost, place in zip(*(flat[k::4] for k in range(4))):
                        table[i][j] = cost, place
                    names.append(row["block"])
                    tables.append(table)
                for block, (first, last) in zip(names, chained(tables)):
                    yield conv_id, block, first, last

        return batched(each(), ends_schema)

    parts = parts.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place")
    tables = parts.mapInArrow(costs, "conv_id bigint, block bigint, costs array<bigint>")
    tables = tables.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return tables.mapInArrow(ends, "conv_id bigint, block bigint, first int, last int")


EDITS = "conv_id bigint, place bigint, step int, edit string, times bigint, old_role string, fault string, role string, text string"


def edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Keeping a turn costs 0, another role 2, deleting 3, and inserting an empty user or
    assistant turn 2.  Blank turns and those whose role and text occurred before must go; a
    kept turn that doesn't end with ``.``, ``!`` or ``?`` costs 1 more.  Of equally cheap
    edits, those with the least letters in order are taken.  Roles count by their first letter.

    Returns one row for each edit, in the order of ``place`` and ``step``: ``edit`` (``K`` keep,
    ``R`` rerole, ``D`` delete, ``I`` insert), ``times`` (how many equal turns it deletes, else 1),
    the ``old_role`` and ``fault`` of the turn, and the ``role`` and ``text`` of a turn that stays.

    Turns are ordered by ``turn``, nulls first, then role and text.  A null role or text is
    taken as empty; rows with a null ``conv_id`` are one conversation.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = saved(with_faults(turns), "faulty-turns")
    ends = saved(block_ends(rows), "block-ends").withColumnsRenamed({"conv_id": "_conv", "block": "_block"})
    rows = rows.join(ends, rows["conv_id"].eqNullSafe(ends["_conv"]) & (rows["block"] == ends["_block"]), "left").drop("_conv", "_block")
    last_blocks = ends.groupBy("_conv").agg(F.max("_block").alias("_last"))
    rows = rows.join(last_blocks, rows["conv_id"].eqNullSafe(last_blocks["_conv"]), "left").withColumn("open", F.col("_last") > F.col("block")).drop("_conv", "_last")
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("times", pa.int64()),
        ("old_role", pa.string()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ])

    def spelled(turn: dict, letters: str, before: int, state: int) -> Iterator[tuple]:
        """The rows of a turn's edits, after which the repaired part goes from state ``before`` to ``state``."""
        key, old = (turn["conv_id"], turn["place"]), (turn["role"], turn["fault"])
        for step, edit in enumerate(letters):
            if edit == INSERT:
                before = after(before)
                yield *key, step, edit, 1, None, None, NAMES[before], ""
                continue
            role = {KEEP: turn["role"], REROLE: NAMES.get(state), DELETE: None}[edit]
            yield *key, step, edit, 1, *old, role, None if edit == DELETE else turn["text"]
            if turn["copies"] > 1:
                fault = "blank" if turn["fault"] == "blank" else "duplicate"
                yield *key, step + 1, DELETE, turn["copies"] - 1, turn["role"], fault, None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for _, turns in runs(batches, "conv_id", "block"):
                paths, waiting, done = None, [], 0
                for turn in turns:
                    if paths is None:
                        state = turn["first"] or NOTHING
                        paths = Survivors(state)
                    paths.turn(turn["role"], turn["fault"])
                    waiting.append(turn)
                    for letters, then in paths.certain():
                        yield from spelled(waiting[done], letters, state, then)
                        state, done = then, done + 1
                    if done > 100:
                        waiting, done = waiting[done:], 0
                last = turn["last"] if turn["last"] is not None else cheapest_end(paths.ordered())
                for (letters, then), turn in zip(paths.finish(last), waiting[done:]):
                    yield from spelled(turn, letters, state, then)
                    state = then
                if not turn["open"]:
                    for k in range(ENDS[last]):
                        state = after(state)
                        yield turn["conv_id"], turn["place"], 9 + k, INSERT, 1, None, None, NAMES[state], ""

        return batched(each(), schema)

    rows = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place")
    return rows.mapInArrow(run, EDITS)


def reports(edits: DataFrame) -> DataFrame:
    """What the edits did to each conversation: faults, cost and the repaired text's digest.

    Returns ``conv_id``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns whose
    roles may not follow each other), ``cost``, ``audit`` (the letters of all edits) and
    ``repaired_sha256`` (of the lines ``role:text``).  Texts are hashed as they pass by.
    """
    ship_package(edits.sparkSession)
    kinds = ("blank", "duplicate", "truncated")
    schema = pa.schema([("conv_id", pa.int64()), *((k, pa.int64()) for k in (*kinds, "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for conv_id, rows in runs(batches, "conv_id"):
                found, illegal, cost, audit, digest = dict.fromkeys(kinds, 0), 0, 0, [], hashlib.sha256()
                before, line_end = None, b""
                for row in rows:
                    edit, times = row["edit"], row["times"]
                    audit.append(edit * times)
                    cost += COST[edit] * times
                    if edit != INSERT:
                        role = row["old_role"][:1]
                        illegal += times - 1 + (before is not None and before + role not in ("su", "ua", "au"))
                        before = role
                        if row["fault"]:
                            found[row["fault"]] += times
                        cost += edit != DELETE and row["fault"] == "truncated"
                    if edit != DELETE:
                        digest.update(line_end + f"{row['role']}:{row['text']}".encode())
                        line_end = b"\n"
                yield conv_id, *found.values(), illegal, cost, "".join(audit), digest.hexdigest()

        return batched(each(), schema)

    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return rows.mapInArrow(run, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'bigint'}" for f in schema))
