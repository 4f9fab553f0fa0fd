"""Repairing conversations whose turns are missing, repeated, cut off or misattributed.

A conversation may open with a system turn and goes on with user and assistant in turn.
The cheapest edits that restore this are a shortest path through a lattice: one layer for
each turn, one node in it for each role that may come next. An auction finds it. Every node
has a price, a lower bound of the cost still to come; a path grows along arcs that their
prices allow exactly and shrinks where a price must rise first.

Long conversations are cut into blocks of turns. What a block costs between any two of its
outer nodes is enough to price the blocks before it, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import and_, itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from territoria.llm.common import map_texts

SPACES = "\t\n\x0b\x0c\r "
# Edits and their costs; keeping a truncated turn costs TRUNCATED more.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5
# Nodes: nothing yet, after the system's turn, after the user's, after the assistant's.
NODES = range(4)
NEXT_ROLE = ["user", "user", "assistant", "user"]
NEXT_NODE = [2, 2, 3, 2]
ALLOWED = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# Turns to insert at a conversation's end: it may end when empty or after the assistant's turn.
END = [0, 2, 1, 0]
BLOCK_BITS = 17  # blocks of up to 2 ** 17 turns
BATCH_CHARS = 4 << 20

Turn = tuple[str, str]  # initial of the role; fault: b(lank), d(uplicate), t(runcated) or a space
Prices = list[int | None]  # by node; None where no path leads on


def arcs(turn: Turn, node: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits open at a node before a turn, in the order of their letters: letter, cost,
    turns passed (0 or 1), node reached."""
    role, fault = turn
    yield DELETE, COSTS[DELETE], 1, node
    yield INSERT, COSTS[INSERT], 0, NEXT_NODE[node]
    if fault not in "bd":
        more = TRUNCATED * (fault == "t")
        kept = ALLOWED.get((node, role)) if role else node
        if kept is not None:
            yield KEEP, COSTS[KEEP] + more, 1, kept
        yield REROLE, COSTS[REROLE] + more, 1, NEXT_NODE[node]


def layer_prices(turn: Turn, ahead: Prices) -> Prices:
    """Exact prices of the nodes before a turn, from those behind it, by auction."""
    options = [[(cost, step, to) for _, cost, step, to in arcs(turn, node) if not step or ahead[to] is not None] for node in NODES]
    alive = [any(step for _, step, _ in options[node]) for node in NODES]
    for _ in NODES:
        alive = [alive[node] or alive[NEXT_NODE[node]] for node in NODES]
    least = min(p for p in ahead if p is not None)  # every path passes the turn, and no edit is gained
    prices: Prices = [least if alive[node] else None for node in NODES]
    exact: set[int] = set()
    for origin in filter(alive.__getitem__, NODES):
        path = [origin]
        while path[-1] not in exact:
            node = path[-1]
            best, step, to = min((cost + (ahead if step else prices)[to], step, to) for cost, step, to in options[node] if step or alive[to])
            if prices[node] < best:
                prices[node] = best
                path = path[:-1] or path
            elif step:
                exact.update(path)
            else:
                path.append(to)
        exact.update(path)
    return prices


def block_prices(turns: Iterable[Turn], ends: Prices) -> list[Prices]:
    """Prices before each turn of a block and, last, behind it (``ends``)."""
    prices = [ends]
    for turn in reversed(list(turns)):
        prices.append(layer_prices(turn, prices[-1]))
    return prices[::-1]


def trace(turns: list[Turn], prices: list[Prices], node: int) -> tuple[str, int]:
    """The cheapest edits from a node on, least in letter order, and the node they lead to.

    With exact prices, every arc whose cost equals the fall in price lies on a cheapest
    path, so the first such letter is the right one.
    """
    letters, place = [], 0
    while place < len(turns):
        price = prices[place][node]
        for letter, cost, step, to in arcs(turns[place], node):
            ahead = prices[place + step][to]
            if ahead is not None and cost + ahead == price:
                break
        letters.append(letter)
        place, node = place + step, to
    return "".join(letters), node


FINAL: Prices = [COSTS[INSERT] * n for n in END]


@lru_cache(maxsize=100_000)
def _short_plan(turns: tuple[Turn, ...]) -> tuple[list[str], list[int]]:
    return _plan(list(turns), FINAL)


def _plan(turns: list[Turn], ends: Prices) -> tuple[list[str], list[int]]:
    """Edits of a block and the node behind it, for each node that a conversation may enter it by."""
    prices = block_prices(turns, ends)
    letters, nodes = zip(*[trace(turns, prices, node) for node in NODES])
    return list(letters), list(nodes)


def _blocks(batches: Iterator[pa.RecordBatch], *more: str) -> Iterator[tuple]:
    """``conv_id, block, turns`` of each block in sorted rows, then its first row's ``more``."""
    names = ["conv_id", "block", "initial", "fault", *more]
    rows = (row for batch in batches for row in zip(*[batch.column(n).to_pylist() for n in names]))
    for (conv, block), group in groupby(rows, itemgetter(0, 1)):
        group = list(group)
        yield conv, block, [row[2:4] for row in group], group[0][4:]


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block costs from every node before it to every node behind it."""
    for conv, block, turns, _ in _blocks(batches):
        costs = [block_prices(turns, [0 if node == end else None for node in NODES])[0] for end in NODES]
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "block": [block], "costs": pa.array([costs], pa.list_(pa.list_(pa.int64())))})


def _block_ends(blocks: pd.DataFrame) -> pd.DataFrame:
    """The price of each node behind every block of one conversation, from the last block back."""
    ends, prices = [], FINAL
    for costs in blocks.sort_values("block", ascending=False)["costs"]:
        ends.append(prices)
        prices = [min(int(c[node]) + p for c, p in zip(costs, prices) if pd.notna(c[node])) for node in NODES]
    return blocks.sort_values("block", ascending=False)[["conv_id", "block"]].assign(ends=ends)


def _block_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block (see :func:`_plan`) beside the sort key of its first turn."""
    for conv, block, turns, (turn, key, ends) in _blocks(batches, "turn", "key", "ends"):
        letters, nodes = _short_plan(tuple(turns)) if ends is None and len(turns) < 20 else _plan(turns, ends or FINAL)
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array([conv], pa.int64()), "turn": pa.array([turn], pa.int64()), "key": pa.array([key], pa.binary()), "block": pa.array([block], pa.int64()),
            "letters": [letters], "nodes": pa.array([nodes], pa.list_(pa.int32())), "faults": ["".join(fault for _, fault in turns)],
        })


def _same(a: DataFrame, b: DataFrame, *columns: str) -> Column:
    return reduce(and_, [a[c].eqNullSafe(b[c]) for c in columns])


def plan_repairs(turns: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The edits of every block of turns. ``turns`` has ``conv_id, turn, key, role, text``."""
    ending = F.rtrim("text", F.lit(SPACES))
    fault = F.when(ending == "", "b").when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "t").otherwise(" ")
    order = ["conv_id", "turn", "key"]
    rows = turns.select(*order, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    rows = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    rows = rows.withColumn("block", F.shiftright("place", BLOCK_BITS))

    # the first of equal turns by its place, so that one much repeated turn burdens no task
    first = rows.groupBy("conv_id", "key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault"))
    rows = keep(rows.join(first, "place", "left").withColumn("fault", fault).drop("new"))

    spans = rows.groupBy("conv_id").agg(F.min("block").alias("from"), F.max("block").alias("to")).filter("from < to")
    cut = rows.join(spans, _same(rows, spans, "conv_id"), "left_semi")
    costs = cut.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").mapInArrow(_block_costs, "conv_id long, block long, costs array<array<long>>")
    ends = costs.groupBy("conv_id").applyInPandas(_block_ends, "conv_id long, block long, ends array<int>")
    rows = rows.join(ends, _same(rows, ends, "conv_id", "block"), "left").select(rows["*"], "ends")
    schema = "conv_id long, turn long, key binary, block long, letters array<string>, nodes array<int>, faults string"
    return rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").mapInArrow(_block_plans, schema)


REPAIRED = "conv_id long, turn long, role string, text string, edit string, fault string, old_role string"


class _Repair:
    """Applies the plans of one conversation to its turns, in order."""

    def __init__(self, conv: int | None):
        self.conv = conv
        self.role_node = self.plan_node = 0
        self.plans: deque[tuple[list[str], list[int], str]] = deque()
        self.edits: deque[tuple[str, str]] = deque()  # letter and fault

    def insert(self) -> tuple:
        role, self.role_node = NEXT_ROLE[self.role_node], NEXT_NODE[self.role_node]
        return self.conv, None, role, "", INSERT, None, None

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if not self.edits:
            letters, nodes, faults = self.plans.popleft()
            turn_faults = iter(faults)
            self.edits.extend((letter, "" if letter == INSERT else next(turn_faults)) for letter in letters[self.plan_node])
            self.plan_node = nodes[self.plan_node]
        while self.edits[0][0] == INSERT:
            self.edits.popleft()
            yield self.insert()
        letter, fault = self.edits.popleft()
        new = role
        if letter == REROLE:
            new, self.role_node = NEXT_ROLE[self.role_node], NEXT_NODE[self.role_node]
        elif letter == KEEP and role:
            self.role_node = ALLOWED[self.role_node, role[0]]
        yield self.conv, turn, new, text, letter, fault.strip() or None, role

    def close(self) -> Iterator[tuple]:
        for _ in range(END[self.role_node]):
            yield self.insert()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The repaired turns of sorted rows, in which a block's plan comes before its turns."""
    repair = None
    for batch in batches:
        for conv, turn, role, text, *plan in zip(*[column.to_pylist() for column in batch.columns]):
            if repair is None or repair.conv != conv:
                if repair:
                    yield from repair.close()
                repair = _Repair(conv)
            if plan[0] is None:
                yield from repair.apply(turn, role, text)
            else:
                repair.plans.append(plan)
    if repair:
        yield from repair.close()


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_repaired` in batches of a few megabytes."""
    types = [pa.int64(), pa.int64(), *[pa.string()] * 5]
    names = ["conv_id", "turn", "role", "text", "edit", "fault", "old_role"]
    rows, chars = [], 0
    for row in _repaired(batches):
        rows.append(row)
        chars += len(row[3]) + 50
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, chars = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair_conversations(turns: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every turn of the repaired conversations, with the edit that put it there.

    ``turns`` has ``conv_id, turn, role`` and ``text``; further columns are left out. A
    conversation's turns are taken by ``turn``, nulls first, equal ones in a fixed order;
    null roles and texts are empty. A turn's ``fault`` is ``b`` (blank), ``d`` (role and text
    seen earlier), ``t`` (ends without ``.``, ``!`` or ``?``) or null. Blank and repeated turns
    are deleted. The other edits are the cheapest (``COSTS``) that leave an empty conversation or
    one of the form system?, then user and assistant in turn, roles told by their initials;
    among equally cheap ones those whose letters come first.

    Returns ``conv_id, turn, role, text, edit, fault, old_role``, deleted turns too (``edit`` D).
    A conversation's rows stand together and in order within their partition.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    key = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256))
    turns = turns.withColumn("key", key)
    plans = keep(plan_repairs(turns, keep))
    rows = turns.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "key", F.col("block").asc_nulls_last())
    return map_texts(rows.select("conv_id", "turn", "role", "text", "letters", "nodes", "faults"), _edit, REPAIRED)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in repaired turns that stand together."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    out = []
    for conv, group in groupby(rows, itemgetter(0)):
        count = dict.fromkeys("bdt", 0)
        digest, joint, audit, before = hashlib.sha256(), "", [], None
        first = last = None
        distinct = illegal = cost = 0
        for _, turn, role, text, edit, fault, old_role in group:
            audit.append(edit)
            cost += COSTS[edit] + TRUNCATED * (fault == "t" and edit != DELETE)
            if edit != DELETE:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            if edit == INSERT:
                continue
            if fault:
                count[fault] += 1
            if before is not None:
                illegal += before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
        gaps = 0 if first is None else last - first + 1 - distinct
        out.append((conv, gaps, *count.values(), illegal, cost, "".join(audit), digest.hexdigest()))
        if len(out) == 1000:
            yield _report_batch(out)
            out = []
    if out:
        yield _report_batch(out)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _report_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * (1 + len(COUNTS)) + [pa.string()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", *COUNTS, "audit", "repaired_sha256"])


def report_repairs(turns: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What was wrong with each conversation and what its repair cost.

    ``gaps`` are turn numbers missing between the least and the greatest; ``blank``,
    ``duplicate`` and ``truncated`` count the turns' faults, ``illegal`` the neighbours whose roles
    do not follow each other; ``audit`` has the letters of all edits, and
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. That hash is made in
    order, so one task reads a conversation's texts, though it never holds them together.
    """
    schema = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"
    return repair_conversations(turns, keep).mapInArrow(_report, schema)
