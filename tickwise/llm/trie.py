"""Prefix trie of conversations: which openings are shared, and what sharing them would save.

A node is a sequence of first turns; its members are the conversations that start with it.
Totals over subtrees are gathered by time-forward processing: Spark sorts the nodes of a shard
by falling depth, and each sends its total to its parent through a priority queue, which gives
it out when the sort reaches the parent. Totals of shards are then added up.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.llm.shared import numbered, stage_table
from tickwise.sources.tables import read_table

# A prime: prefixes are told apart by two sums of weighted turn digests modulo this number.
PRIME = (1 << 61) - 1
WORD = r"[^\x20\x09-\x0D]+"
QUEUE_IN_MEMORY = 500_000
NODE = ["depth", "x", "y"]


class MessageQueue:
    """Priority queue of fixed-width messages that keeps at most ``limit`` in memory.

    What exceeds that goes, sorted, to an unnamed file of the task, and is merged on reading.
    """

    def __init__(self, limit: int):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, message: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.limit:
            run = stored_run(sorted(self.heap))
            self.heap = []
            heapq.heappush(self.runs, (next(run), len(self.runs), run))

    def first(self) -> tuple[int, ...] | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple[int, ...]:
        if not self.runs or self.heap and self.heap[0] <= self.runs[0][0]:
            return heapq.heappop(self.heap)
        message, number, run = self.runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, run))
        return message


def stored_run(messages: list[tuple[int, ...]], rows: int = 4096) -> Iterator[tuple[int, ...]]:
    """The messages, written to an unnamed file and read back a block at a time."""
    width = len(messages[0])
    file = tempfile.TemporaryFile()
    np.array(messages, np.int64).tofile(file)
    file.seek(0)

    def read():
        with file:
            while len(block := np.fromfile(file, np.int64, rows * width)):
                yield from map(tuple, block.reshape(-1, width).tolist())

    return read()


def turn_digest() -> tuple[Column, Column]:
    """Two 60-bit numbers that stand for a turn's ``role`` and ``text``; NULL counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return tuple(F.conv(F.substring(digest, at, 15), 16, 10).cast("bigint") for at in (1, 16))


def in_turn_order() -> list[Column]:
    """Order of a conversation's turns: by ``turn``, NULL first; equal ones by their digests."""
    return [F.col("turn").asc_nulls_first(), *turn_digest()]


def prefix_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0, with the prefix (``x``, ``y``) reached there
    and its parent's (``px``, ``py``).

    A prefix's numbers are running sums, so a conversation with very many turns is summed in slices.
    """
    x, y = turn_digest()
    words = F.regexp_count("text", F.lit(WORD))
    marks = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", x.alias("tx"), y.alias("ty"), F.coalesce(words, F.lit(0)).alias("words"))
    placed = numbered(marks, "conv_id", [F.col("turn").asc_nulls_first(), "tx", "ty"], "trie-turns")

    def term(digest, seed):
        weight = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "position"), 4)
        return (F.col(digest).cast("decimal(19,0)") * weight.cast("decimal(19,0)") % PRIME).cast("decimal(19,0)")

    placed = placed.withColumns({"tx": term("tx", 1), "ty": term("ty", 2)})
    sums = placed.groupBy("conv_id", "slice").agg(F.sum("tx").alias("sx"), F.sum("ty").alias("sy"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("conv_id", "slice", F.sum("sx").over(earlier).alias("bx"), F.sum("sy").over(earlier).alias("by")).where("bx IS NOT NULL")
    here = Window.partitionBy("conv_id", "slice").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    placed = join_small(placed.withColumns({"sx": F.sum("tx").over(here), "sy": F.sum("ty").over(here)}), before, ["conv_id", "slice"], "left")

    def number(total, offset, own=None):
        total = F.col(total) + F.coalesce(offset, F.lit(0))
        return ((total if own is None else total - F.col(own)) % PRIME).cast("bigint")

    # What continues a conversation gets a shard apart from those that begin in the same slice.
    placed = placed.withColumn("slice", 2 * F.col("slice") + F.col("bx").isNotNull().cast("int"))
    steps = placed.select(
        "conv_id", "slice", (F.col("position") + 1).alias("depth"), number("sx", "bx").alias("x"), number("sy", "by").alias("y"),
        number("sx", "bx", "tx").alias("px"), number("sy", "by", "ty").alias("py"), "words", (F.col("position") + 1 == F.col("size")).alias("last"))
    zero = F.lit(0).cast("bigint")

    def roots(rows, slice_, last):
        return rows.select("conv_id", slice_.alias("slice"), zero, zero, zero, zero, zero, F.lit(0), F.lit(last))

    started = placed.where("position = 0")
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(started, "conv_id", "left_anti")
    return steps.union(roots(started, F.col("slice"), False)).union(roots(silent, zero, True))


def subtree_totals(steps: DataFrame, queue_size: int = QUEUE_IN_MEMORY) -> DataFrame:
    """``(depth, x, y, n_leaves, saved_tokens)``: the own values of ``steps`` summed over each subtree.

    A shard (``slice``) is a part of the sorted turns. A conversation cut by its border passes
    the totals of its later parts to all steps of the earlier ones; such a later part shares its
    shard with no conversation that begins there.
    """
    def run(batches):
        queue, shard, node, leaves, saved, parent = MessageQueue(queue_size), None, None, 0, 0, None
        out = []

        def close():
            """Take in what the children sent, and pass the sum on."""
            nonlocal leaves, saved
            while (message := queue.first()) is not None and message[:3] <= node:
                queue.pop()
                if message[:3] == node:
                    leaves, saved = leaves + message[3], saved + message[4]
            out.append((-node[0], node[1], node[2], leaves, saved))
            if node[0] < 0:
                queue.push((node[0] + 1, *parent, leaves, saved))

        def table():
            columns = np.array(out, np.int64).reshape(-1, 5).T
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*NODE, "n_leaves", "saved_tokens"])

        for batch in batches:
            for at, depth, x, y, px, py, own_leaves, own_saved in zip(*(c.to_pylist() for c in batch.columns)):
                if (at, -depth, x, y) != (shard, *(node or ())):
                    if node is not None:
                        close()
                    if at != shard:
                        queue = MessageQueue(queue_size)
                    shard, node, parent, leaves, saved = at, (-depth, x, y), (px, py), 0, 0
                leaves, saved = leaves + own_leaves, saved + own_saved
            if out:
                yield table()
        if node is not None:
            close()
            yield table()

    rows = steps.select("slice", *NODE, "px", "py", "leaf", "saved").repartition("slice").sortWithinPartitions(
        "slice", F.desc("depth"), "x", "y")
    within = rows.mapInArrow(run, "depth long, x long, y long, n_leaves long, saved_tokens long")
    later = Window.partitionBy("conv_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy("conv_id", "slice").agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s"))
    passed = parts.select("conv_id", "slice", F.sum("l").over(later).alias("l"), F.sum("s").over(later).alias("s")).where("l IS NOT NULL")
    across = join_small(steps, passed, ["conv_id", "slice"]).select(*NODE, "l", "s")
    return within.union(across).groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def member_digests(steps: DataFrame) -> DataFrame:
    """``(depth, x, y, ends_sha256)``: digest of the ascending ids of the conversations that end at a node.

    Ids are first joined in short runs; a node with very many then streams through its hash run by run.
    """
    runs = steps.where("last").groupBy(*NODE, F.floor(F.col("conv_id") / 4096).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        node = digest = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    ordered = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
    return ordered.mapInArrow(run, "depth long, x long, y long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by its smallest member ``conv_id`` and its ``depth``; the root, depth 0,
    has all conversations as members. ``conversations`` may list more ``conv_id``s, without
    turns. Columns: ``parent_conv_id`` (NULL for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` childless nodes in the subtree, ``saved_tokens``, the words that the subtree's
    shared turns hold beyond one copy, and ``ends_sha256``, the SHA-256 of the comma-joined ids
    of members that have no further turn. NULL roles and texts count as empty, and turns
    without a ``conv_id`` belong to no conversation. No conversations, no nodes.
    """
    steps = stage_table(prefix_steps(turns, turns if conversations is None else conversations), "trie-steps")
    nodes = steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                     F.max("words").alias("words"), F.max("px").alias("px"), F.max("py").alias("py"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stage_table(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # A node's own values lie on the path of its smallest member.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = subtree_totals(steps.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"]))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, NODE).join(member_digests(steps), NODE, "left").join(parents, ["depth", "px", "py"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of the stored conversations."""
    return conversation_trie(read_table(spark, tables_dir, "conversations"))
