"""Near-duplicate embeddings by collisions in sorted one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import connected_components, free_shuffles, small_batches, stage_table
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table

MIN_COSINE = 0.9
RECALL = 0.98
# Directions that a projection combines at most, and random rotations used at most.
MOST_COMBINED, MOST_TURNS = 4, 24
# Vectors that one may meet over all its lists, on average, before more directions are combined.
MEETINGS = 4_000
# Half width of a query's window, in standard deviations of the difference between two
# projections of a pair at the least cosine.
WINDOW = 3.0
CALIBRATION_PAIRS = 4_000
VECTORS_PER_BATCH = 2_048
# Lists beyond this length are compared part by part, in tasks of their own.
LONG_LIST = 4_000
# Rows compared with their windows at a time, and near pairs held at a time.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 128, 500_000


@lru_cache(maxsize=64)
def rotation(dimensions: int, turn: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([dimensions, turn]).normal(size=(dimensions, dimensions)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def projections(vectors: np.ndarray, turn: int, combined: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the two projections of a rotation on which each unit vector lies farthest out.

    A projection goes along the sum of ``combined`` axes of the rotation, each taken forwards or
    backwards. Near vectors share many of their leading axes; all other projections say little
    about a vector and are left out.
    """
    dimensions = vectors.shape[1]
    along = vectors @ rotation(dimensions, turn).T
    far = np.abs(along)
    some = min(combined + 1, dimensions)
    lead = np.argpartition(-far, some - 1, axis=1)[:, :some]
    lead = np.take_along_axis(lead, np.argsort(-np.take_along_axis(far, lead, axis=1), axis=1, kind="stable"), axis=1)
    keys, values = [], []
    for places in ([*range(combined)], [*range(combined - 1), combined])[:1 + (some > combined)]:
        axes = np.sort(lead[:, places], axis=1)
        signed = 2 * axes + (np.take_along_axis(along, axes, axis=1) > 0)
        keys.append(reduce(lambda k, i: k * 2 * dimensions + signed[:, i], range(combined), np.zeros(len(vectors), dtype=np.int64)))
        values.append(np.take_along_axis(far, axes, axis=1).sum(axis=1) / np.sqrt(combined))
    return np.stack(keys, axis=1), np.stack(values, axis=1)


def window_width(dimensions: int, min_cosine: float) -> float:
    return WINDOW * np.sqrt((2 - 2 * min_cosine) / dimensions)


def first_meeting(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray], width: float) -> np.ndarray:
    """Smallest key of the projections in which the vectors of each pair meet, -1 where they don't."""
    first = np.full(len(x[0]), np.iinfo(np.int64).max)
    for i in range(x[0].shape[1]):
        for j in range(y[0].shape[1]):
            met = (x[0][:, i] == y[0][:, j]) & (np.abs(x[1][:, i] - y[1][:, j]) <= width)
            first = np.where(met, np.minimum(first, x[0][:, i]), first)
    return np.where(first == np.iinfo(np.int64).max, -1, first)


def choose_lists(dimensions: int, vectors: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """How many axes to combine for a table of so many vectors, and in how many rotations.

    More axes make more and shorter lists, so that the number of vectors met doesn't follow
    the table's size. Rotations are added until ``recall`` of pairs at ``min_cosine`` meet.
    """
    rng = np.random.default_rng(1)
    x, y = (rng.normal(size=(CALIBRATION_PAIRS, dimensions)) for _ in range(2))
    x = unit(x)
    y -= (y * x).sum(axis=1, keepdims=True) * x
    y = min_cosine * x + np.sqrt(1 - min_cosine ** 2) * y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-300)
    width, best = window_width(dimensions, min_cosine), None
    for combined in range(1, min(MOST_COMBINED, max(dimensions - 1, 1)) + 1):
        apart = np.ones(CALIBRATION_PAIRS, dtype=bool)
        turns = 0
        while apart.mean() > 1 - recall and turns < MOST_TURNS:
            apart[apart] = first_meeting(projections(x[apart], turns, combined), projections(y[apart], turns, combined), width) < 0
            turns += 1
        if best and apart.mean() > 1 - recall:
            break
        best = combined, turns
        if vectors * turns * 4 / (comb(dimensions, combined) * 2 ** combined) <= MEETINGS:
            break
    return best


def whole_lists(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Sorted rows, cut only where a column of ``by`` changes."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        if not len(rows):
            continue
        same = np.all([(c := rows[name].to_numpy()) == c[-1] for name in by], axis=0)
        start = int(np.argmax(same))
        if start:
            yield rows.slice(0, start)
        rest = rows.slice(start)
    if rest:
        yield rest


def join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``group``, the smallest row of each row's group, after linking the rows ``i`` and ``j``."""
    while True:
        a, b = group[i], group[j]
        apart = a != b
        if not apart.any():
            return group
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group != group[group]).any():
            group = group[group]


def links_in_lists(rows: pa.Table, vectors: np.ndarray, turn: int, combined: int, min_cosine: float) -> pa.RecordBatch:
    """``(node, others, linked)`` of the rows with near vectors in their windows: how many, and a row of the same group.

    A pair that has met before, in an earlier rotation or a list with a smaller key, is left out.
    """
    key, cell, part, value, node, copies = (rows[c].to_numpy() for c in ("key", "cell", "part", "value", "node", "copies"))
    width = window_width(vectors.shape[1], min_cosine)
    new_list = np.r_[True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])]
    start = np.flatnonzero(new_list)[np.cumsum(new_list) - 1]
    others, group = np.zeros(len(node)), np.arange(len(node))

    def count(i, j):
        nonlocal others, group
        used, at = np.unique(np.r_[i, j], return_inverse=True)
        a, b = at[:len(i)], at[len(i):]
        first = np.ones(len(i), dtype=bool)
        for t in range(turn + 1):
            keys, values = projections(vectors[used], t, combined)
            met = first_meeting((keys[a], values[a]), (keys[b], values[b]), width)
            first &= met < 0 if t < turn else (met < 0) | (met == key[i])
        i, j = i[first], j[first]
        others += np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        group = join_groups(group, i, j)

    near, held = [], 0
    for begin in range(0, len(node), ROWS_AT_ONCE):
        end = min(begin + ROWS_AT_ONCE, len(node))
        low = start[begin] + np.searchsorted(value[start[begin]:begin], value[begin] - width)
        i, j = np.nonzero(vectors[begin:end] @ vectors[low:end].T >= min_cosine)
        i, j = i + begin, j + low
        meet = (j < i) & (start[i] == start[j]) & (value[i] - value[j] <= width) & (node[i] != node[j])
        # Across two parts of a long list, only pairs between them count; each part has its own cell.
        meet &= (part[i] != part[j]) | rows["within"].to_numpy()[i]
        near.append((i[meet], j[meet]))
        held += len(near[-1][0])
        if held >= PAIRS_AT_ONCE or (held and end == len(node)):
            count(*(np.concatenate(side) for side in zip(*near)))
            near, held = [], 0
    linked = others > 0
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(others[linked].astype(np.int64)), pa.array(node[group[linked]])], ["node", "others", "linked"])


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, n_links, component_id)`` per row: how many other vectors have a cosine of
    ``min_cosine`` or more to it, and the smallest id reachable over such links.

    Vectors are entered in sorted one-dimensional projections. Around each vector a window is
    laid in every list it is in, and the vectors met there are compared exactly. Lists are
    chosen so that 98 in 100 pairs at the least cosine meet, and more of the nearer ones. Each
    rotation's lists are worked off before the next are made, and a list hands on counts and
    groups instead of pairs, so storage follows the table's size. Equal vectors are compared as one.

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers link with nothing,
    and neither do vectors of different lengths. Repeated rows link with each other. Rows with
    a NULL id are not compared and have no group.
    """
    spark = table.sparkSession
    small_batches(spark, VECTORS_PER_BATCH)
    single = table.schema[vector_col].dataType.simpleString() == "array<float>"
    number = np.dtype(np.float32 if single else np.float64)
    vector = F.col("v")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Two hashes, of the vector and its reverse, stand for it in joins.
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>" if single else "array<double>").alias("v")).select(
        "id", "v", F.when(usable & F.col("id").isNotNull(), F.struct(F.xxhash64("v").alias("x"), F.xxhash64(F.reverse("v")).alias("y"))).alias("h"))
    with free_shuffles(spark):
        points = stage_table(rows.where("h IS NOT NULL").groupBy("h").agg(
            F.min("id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v")), "vectors")
        lists = {n: choose_lists(n, count, min_cosine) for n, count in points.groupBy(F.size("v")).count().collect()}
        turns = max((t for _, t in lists.values()), default=1)

        def by_size(batches):
            for batch in batches:
                lengths = batch.column("v").value_lengths().to_numpy()
                for n in np.unique(lengths).tolist():
                    some = batch.filter(pa.array(lengths == n))
                    yield n, some, some.column("v").flatten().to_numpy().reshape(-1, n)

        def measure(batches):
            for n, _, vectors in by_size(batches):
                vectors = unit(vectors)
                for turn in range(lists[n][1]):
                    keys, counts = np.unique(projections(vectors, turn, lists[n][0])[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), turn, dtype=np.int32)), pa.array(np.full(len(keys), n, dtype=np.int32)),
                                                      pa.array(keys), pa.array(counts)], ["turn", "size", "key", "n"])

        vectors = spread_for_cpu(points.select(F.col("node").cast("long"), "copies", "v"))
        long_lists = stage_table(vectors.mapInArrow(measure, "turn int, size int, key long, n long").groupBy("turn", "size", "key").agg(
            F.ceil(F.sum("n") / LONG_LIST).cast("int").alias("parts")).where("parts > 1"), "long-lists")
        found = new_work_dir(spark, "vector-links")
        for turn in range(turns):
            def enter(batches, turn=turn):
                for n, some, vectors in by_size(batches):
                    if turn < lists[n][1]:
                        raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(n * number.itemsize), len(vectors), [None, pa.py_buffer(np.ascontiguousarray(vectors))]).cast(pa.binary())
                        for keys, values in zip(*(side.T for side in projections(unit(vectors), turn, lists[n][0]))):
                            yield pa.RecordBatch.from_arrays([
                                pa.array(np.full(len(keys), n, dtype=np.int32)), pa.array(np.ascontiguousarray(keys)), pa.array(np.ascontiguousarray(values)),
                                some.column("node"), some.column("copies"), raw], ["size", "key", "value", "node", "copies", "v"])

            def compare(batches, turn=turn):
                for chunk in whole_lists(batches, ["size", "key", "cell"]):
                    sizes = chunk["size"].to_numpy()
                    for n in np.unique(sizes).tolist():
                        some = chunk.filter(pa.array(sizes == n))
                        vectors = np.frombuffer(b"".join(some["v"].to_pylist()), dtype=number).reshape(-1, n)
                        yield links_in_lists(some, unit(vectors), turn, lists[n][0], min_cosine)

            entries = vectors.mapInArrow(enter, "size int, key long, value double, node long, copies long, v binary")
            # A row of a long list goes to every pair of parts that holds its own.
            entries = join_small(entries, long_lists.where(F.col("turn") == turn).drop("turn"), ["size", "key"], "left").withColumn(
                "parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
                "size", "key", "value", "node", "copies", "v", "part", (F.col("part") == F.col("other")).alias("within"),
                (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("cell"))
            entries.repartition("size", "key", "cell").sortWithinPartitions("size", "key", "cell", "value").mapInArrow(
                compare, "node long, others long, linked long").write.mode("append").parquet(found)
        links = spark.read.schema("node long, others long, linked long").parquet(found)
        components = connected_components(links.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    named = points.select("h", F.col("node").cast("long").alias("node"), "copies").join(linked, "node", "left").join(components, "node", "left").select(
        "h", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.select("id", "h").join(named, "h", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding; the smallest id of a group is kept."""
    groups = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
