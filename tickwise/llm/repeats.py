"""Exact removal of long repeated passages, with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import small_batches, stage_table
from tickwise.sources.tables import read_table

PASSAGE_BYTES = 400
# Anchors are hashes of this many bytes (a power of two).
ANCHOR_BYTES = 128
# Neighbouring starts whose passages are compared together.
STARTS = 39
# Symbols of one suffix array, and the most strings of one core put into it; cores with more
# are counted passage by passage.
ARRAY_SYMBOLS, CORE_STRINGS = 200_000, 4_000

MIX = np.uint64(0x9E3779B97F4A7C15)
TURN = np.uint64(0xC2B2AE3D27D4EB4F)
LOW = np.uint64(0xFFFFFFFF)


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in lexicographic order, in linear time.

    Suffixes are first grouped by their first symbol. Groups are then taken from the highest
    to the lowest: each member points to the last suffix before it in a lower group, and the
    suffixes pointed at leave their group for a new one just above it, the more pointers the
    higher. That leaves together the suffixes that share their longest Lyndon prefix. A
    second pass emits the order inside all groups: whatever precedes the next suffix in
    order, and what it points to, comes next in its own group.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    group, members, below = [0] * n, {}, {}
    start = 0
    for i, s in enumerate(order):
        if i and text[s] != text[order[i - 1]]:
            below[i], start = start, i
        group[s] = start
        members.setdefault(start, set()).add(s)
    below[n] = start
    size = {g: len(m) for g, m in members.items()}
    previous = [-1] * n
    top = n
    while top:
        g = below[top]
        pointers: dict[int, int] = {}
        for i in sorted(members[g]):
            p = i - 1
            while p >= 0 and group[p] >= g:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, count in pointers.items():
            moves.setdefault((-count, group[p]), []).append(p)
        for (_, old), moved in sorted(moves.items()):
            if len(moved) == size[old]:
                continue
            end, size[old] = old + size[old], size[old] - len(moved)
            new = end - len(moved)
            below[end], below[new], size[new] = new, old, len(moved)
            members[old].difference_update(moved)
            members[new] = set(moved)
            for p in moved:
                group[p] = new
        top = g
    out, place, put = [0] * n, {g: g for g in size}, [False] * n
    for i in range(-1, n):
        s = (out[i] if i >= 0 else n) - 1
        while s >= 0 and not put[s]:
            put[s] = True
            out[place[group[s]]] = s
            place[group[s]] += 1
            s = previous[s]
    return out


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """For each place in ``order``, the common prefix with the suffix one place before."""
    rank = [0] * len(text)
    for i, s in enumerate(order):
        rank[s] = i
    out, held = [0] * len(text), 0
    for s, r in enumerate(rank):
        if not r:
            held = 0
            continue
        other = order[r - 1]
        while max(s, other) + held < len(text) and text[s + held] == text[other + held]:
            held += 1
        out[r] = held
        held = max(0, held - 1)
    return out


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: hash, place, and the first and last start of the passages they stand for.

    A passage of ``length`` bytes is tied to the least hash of ``ANCHOR_BYTES`` bytes in it,
    the first of equals, so equal passages have equal anchors at equal distance.
    """
    if len(text) < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    h, span = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + MIX, 1
    while span < ANCHOR_BYTES:
        h = (h[:-span] * TURN) ^ (h[span:] * MIX)
        h ^= h >> np.uint64(29)
        span *= 2
    h *= MIX
    least, size, wanted = (h & ~LOW) | np.arange(len(h), dtype=np.uint64), 1, length - ANCHOR_BYTES + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return h[place[first]].view(np.int64), place[first], first, np.append(first[1:], len(place)) - 1


def pieces(text: bytes, marked: set[int], length: int):
    """Passages of a text at marked anchors, ``STARTS`` neighbouring starts together.

    Such passages share a core; each is the core with bytes from a left and a right arm.
    Yields the core's hash, the hash of all three, the arms and the first start.
    """
    digest = xxhash.xxh3_128_digest
    for h, at, first, last in zip(*(a.tolist() for a in anchors(text, length))):
        if h not in marked:
            continue
        for near in range(at - last - (at - last) % STARTS, at - first + 1, STARTS):
            far = near + STARTS - 1
            a, b = max(first, at - far), min(last, at - near)
            core = text[at - near:at - far + length]
            left, right = text[a:at - near], text[at - far + length:b + length]
            yield digest(core), digest(b"%d:%b" % (len(left), text[a:b + length])), left, right, a


def repeated_starts(cores: list[list[tuple]]) -> list[tuple]:
    """``(whole, from, to)`` for the runs of starts whose passage another string of its core has.

    ``cores`` holds the strings ``(whole, left, right)`` of each core. All become one text in
    which a core is a single symbol, so that passages are equal if ``STARTS`` symbols are.
    """
    text: list[int] = []
    owner = []
    mark = 256
    for strings in cores:
        core, mark = mark, mark + 1
        for whole, left, right in strings:
            owner.append((len(text), len(right) + len(left) + 1 - STARTS + 1, whole))
            text += [*left, core, *right, mark]
            mark += 1
    order = suffix_array(text)
    shared = common_prefixes(text, order)
    found = np.zeros(len(text) + 1, dtype=bool)
    enough = np.flatnonzero(np.array(shared) >= STARTS)
    places = np.array(order)
    found[places[enough]] = found[places[enough - 1]] = True
    out = []
    for begin, starts, whole in owner:
        flags = np.diff(np.concatenate([[0], found[begin:begin + starts], [0]]).astype(np.int8))
        out += [(whole, int(a), int(b)) for a, b in zip(np.flatnonzero(flags == 1), np.flatnonzero(flags == -1))]
    return out


def compare_cores(strings: DataFrame) -> DataFrame:
    """``(whole, from, to)``: runs of starts with repeated passages, by suffix arrays."""
    def run(batches):
        waiting, symbols, core, held = [], 0, None, []

        def result():
            rows = repeated_starts(waiting)
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.int32()))],
                                              ["whole", "from", "to"])

        for batch in batches:
            for c, *string in zip(*(x.to_pylist() for x in batch.columns)):
                if c != core:
                    if len(held) > 1:
                        waiting.append(held)
                        symbols += 2 * STARTS * len(held)
                    core, held = c, []
                    if symbols >= ARRAY_SYMBOLS:
                        yield result()
                        waiting, symbols = [], 0
                held.append(tuple(string))
        if len(held) > 1:
            waiting.append(held)
        if waiting:
            yield result()

    rows = strings.select("core", "whole", "left", "right").repartition("core").sortWithinPartitions("core")
    return rows.mapInArrow(run, "whole binary, from int, to int")


def count_passages(strings: DataFrame) -> DataFrame:
    """The same as ``compare_cores`` for cores with very many strings: each passage is counted."""
    every = strings.select("core", "whole", "left", "right", F.explode(
        F.sequence(F.lit(0), F.length("left") + F.length("right") + 1 - STARTS)).alias("from"))
    head = F.expr("substring(left, from + 1, length(left))")
    tail = F.expr(f"substring(right, 1, {STARTS} - 1 - (length(left) - from))")
    every = every.select("core", "whole", "from", head.alias("head"), tail.alias("tail"))
    twice = every.groupBy("core", "head", "tail").count().where("count > 1").drop("count")
    return every.join(twice, ["core", "head", "tail"]).select("whole", "from", (F.col("from") + 1).alias("to"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``(key, copied, ranges)`` for texts (``key, text``) with passages found elsewhere.

    ``copied`` tells that the whole text occurs again. ``ranges`` are starts of repeated
    passages, as ``(from, to)``.
    """
    def mark(batches):
        for batch in batches:
            found = [anchors(t, length)[0] for t in batch.column(1).to_pylist()]
            unique = [np.unique(h, return_counts=True) for h in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([h for h, _ in unique], pa.list_(pa.int64())),
                pa.array([h[n > 1] for h, n in unique], pa.list_(pa.int64()))], ["key", "once", "twice"])

    long = texts.where(F.octet_length("text") >= length)
    seen = stage_table(spread_for_cpu(long).mapInArrow(mark, "key binary, once array<long>, twice array<long>"), "anchors")
    copied = seen.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("copied"))
    each = seen.select("key", F.explode("once").alias("anchor"))
    shared = each.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("anchor").union(
        seen.select(F.explode("twice"))).distinct()
    # Written first, so that the join with the texts can split a key with very many copies.
    marked = stage_table(each.join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("marked")), "marked-texts")

    def cut(batches):
        last = None
        for batch in batches:
            rows = []
            for key, text, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:  # copies of a text follow each other; one stands for all
                    rows += [(*p, key) for p in pieces(text, set(hashes), length)]
                last = key
            types = (pa.binary(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["core", "whole", "left", "right", "start", "key"])

    cuts = stage_table(long.join(marked, "key").sortWithinPartitions("key").select("key", "text", "marked").mapInArrow(
        cut, "core binary, whole binary, left binary, right binary, start long, key binary"), "passages")
    strings = cuts.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("left", "right")).alias("arms")).select(
        "core", "whole", "n", "arms.*")
    strings = stage_table(strings, "passage-strings")
    cores = strings.groupBy("core").agg(F.count("*").alias("strings")).where("strings > 1")
    several = strings.join(cores, "core")
    within = compare_cores(several.where(F.col("strings") <= CORE_STRINGS)).union(
        count_passages(several.where(F.col("strings") > CORE_STRINGS)))
    again = strings.where("n > 1").select("whole", F.lit(0).alias("from"), (F.length("left") + F.length("right") + 2 - STARTS).alias("to"))
    ranges = cuts.select("whole", "key", "start").join(within.union(again), "whole").groupBy("key").agg(
        F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("ranges"))
    return stage_table(ranges.join(copied, "key", "full").select(
        "key", F.coalesce("copied", F.lit(False)).alias("copied"), "ranges"), "repeated-ranges")


def covered(ranges: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Byte runs covered by passages that start in the given ranges."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        b += length - 1
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_BYTES) -> DataFrame:
    """``(id, kept, removed)`` per row: the bytes that remain of each text, and the runs taken out.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in
    the same text or another; all strings are judged on the texts as given, and none crosses
    from one text to the next. The result is exact at any size.

    Texts are cut at anchors chosen by content, so that equal strings meet in one group.
    Groups whose strings differ at the ends are compared by suffix arrays. NULL and empty
    texts stay empty; all of several equal rows lose their text if it is long enough.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    found = repeated_ranges(rows.select("key", "text"), length)

    def take_out(batches):
        for batch in batches:
            kept, gone = [], []
            for text, copied, ranges in zip(*(c.to_pylist() for c in batch.columns[1:])):
                runs = [(0, len(text))] if copied else covered([(r["from"], r["to"]) for r in ranges or []], length)
                ends = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                gone.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(kept, pa.binary()),
                pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "kept", "removed"])

    joined = rows.join(found, "key", "left").select("id", "text", F.coalesce("copied", F.lit(False)), "ranges")
    return joined.mapInArrow(take_out, f"id {kind}, kept binary, removed array<struct<start: bigint, end: bigint>>") \
        .withColumnRenamed("id", id_col)


def repeat_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, how much of it repeats elsewhere, and a digest of the rest."""
    rows = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return rows.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
