"""SimHash near-duplicate detection by a binary trie self-join."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import connected_components, small_batches, stage_table
from tickwise.sources.tables import read_table

HASH_SEED = 42
# Bits of each byte value, highest first: turns byte counts into bit counts.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
LANES = np.arange(8, dtype=np.int64) * 256
# Node pairs of the trie walked at once.
FRONTIER = 1_000_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, as an unsigned number.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[shingle_words - 1:])]
    lanes = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8) + LANES
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fp)`` per row of ``docs``; the fingerprint is the unsigned value's signed twin."""
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            out = np.array([simhash(t or b"", shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], ["id", "fp"])

    return spread_for_cpu(rows).mapInArrow(run, f"id {kind.simpleString()}, fp long")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; a label is its group's least index."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(jumped := labels[labels], labels):
            labels[:] = jumped


def trie_groups(values: np.ndarray, starts: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """Group labels of sorted 64-bit ``values`` linked at ``max_bits`` or fewer differing bits.

    ``starts`` holds the first index of each run whose top ``shared_bits`` bits agree; each
    run is a binary trie over its lower bits, a node being a range of the sorted values.
    Pairs of nodes of one level go down together, adding a differing bit where they take
    different sides, and are dropped beyond ``max_bits``. A pair of single values is
    compared at once.
    """
    n = len(values)
    labels = np.arange(n)
    ends = np.append(starts[1:], n)
    several = ends - starts > 1
    zeros = np.zeros(several.sum(), dtype=np.int64)
    first = starts[several], ends[several]
    stack = [(64 - shared_bits, (*first, *first, zeros))]
    while stack:
        depth, (al, ah, bl, bh, wrong) = stack.pop()
        if len(al) > FRONTIER:
            half = len(al) // 2
            stack += [(depth, tuple(x[:half] for x in (al, ah, bl, bh, wrong))),
                      (depth, tuple(x[half:] for x in (al, ah, bl, bh, wrong)))]
            continue
        single = (ah - al == 1) & (bh - bl == 1)
        if depth == 0:
            # Values are distinct, so no two of them are left in one leaf.
            merge_labels(labels, al, bl)
            continue
        if single.any():
            x, y = al[single], bl[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            merge_labels(labels, x[near], y[near])
            al, ah, bl, bh, wrong = (v[~single] for v in (al, ah, bl, bh, wrong))
        if not len(al):
            continue
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(depth - 1)) & np.uint64(1), dtype=np.int64)])
        am, bm = ah - (ones[ah] - ones[al]), bh - (ones[bh] - ones[bl])
        same = al == bl
        cross = wrong + 1
        parts = [(al, am, bl, bm, wrong), (am, ah, bm, bh, wrong), (al, am, bm, bh, cross),
                 tuple(v[~same] for v in (am, ah, bl, bm, cross))]
        nxt = tuple(np.concatenate(x) for x in zip(*parts))
        keep = (nxt[1] > nxt[0]) & (nxt[3] > nxt[2]) & (nxt[4] <= max_bits)
        keep &= ~((nxt[0] == nxt[2]) & (nxt[1] - nxt[0] == 1))
        if keep.any():
            stack.append((depth - 1, tuple(x[keep] for x in nxt)))
    return labels


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` differing bits.

    ``distinct`` has one row ``(fp, node)`` per fingerprint. The 64 bits are cut into
    ``max_bits + 1`` blocks; two near fingerprints agree in at least one of them, so one
    trie per block value finds every link. Each task returns a star per group it
    finds, never all pairs.
    """
    blocks = max_bits + 1
    widths = [64 // blocks + (i < 64 % blocks) for i in range(blocks)]
    offsets = [0, *accumulate(widths)][:-1]
    turned = F.array(*[F.struct(
        F.lit(i).alias("block"),
        (F.shiftleft("fp", o).bitwiseOR(F.shiftrightunsigned("fp", 64 - o)) if o else F.col("fp")).alias("turned"),
        F.shiftrightunsigned(F.shiftleft("fp", o), 64 - w).alias("top"),
    ) for i, (o, w) in enumerate(zip(offsets, widths))])
    rows = (distinct.select("node", F.explode(turned).alias("t")).select("t.block", "t.top", "t.turned", "node")
            .repartition("block", "top").sortWithinPartitions("block", "turned"))

    def links(held):
        block, top, turned, node = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(4))
        starts = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (top[1:] != top[:-1])))
        out = []
        for i in range(blocks):
            lo, hi = np.searchsorted(block, [i, i + 1])
            if lo < hi:
                s = starts[(starts >= lo) & (starts < hi)] - lo
                root = trie_groups(turned[lo:hi].view(np.uint64), s, widths[i], max_bits) + lo
                moved = np.flatnonzero(root != np.arange(lo, hi)) + lo
                out.append((node[moved], node[root[moved - lo]]))
        a, b = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches):
        held, rows_held = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            top, block = batch.column(1).to_numpy(), batch.column(0).to_numpy()
            changes = np.flatnonzero((top[1:] != top[:-1]) | (block[1:] != block[:-1]))
            if rows_held >= 200_000 and len(changes):
                cut = int(changes[0]) + 1
                yield links([*held, batch.slice(0, cut)])
                batch = batch.slice(cut)
                held, rows_held = [], 0
            held.append(batch)
            rows_held += batch.num_rows
        if held:
            yield links(held)

    return rows.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: near-duplicate groups by SimHash.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and linked rows
    form a group named by its smallest id. Equal fingerprints are reduced to one before the
    join. NULL and wordless texts share fingerprint zero and are grouped like any others.
    Repeated rows are returned as often as they occur; a row with a NULL id belongs
    to the group of its fingerprint, whose name is NULL if no row with an id has it. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    small_batches(docs.sparkSession)
    marks = stage_table(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = marks.groupBy("fp").agg(F.min("id").alias("node"))
    links = near_links(distinct.where("node IS NOT NULL"), max_bits)
    groups = connected_components(links)
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that name their near-duplicate group, with all their columns.

    A repeated id is kept once. Rows with a NULL id are all kept: nothing tells which
    of them a group's name would mean.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    named = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_kept")).distinct()
    kept = docs.join(named, F.col(id_col) == F.col("_kept"), "left_semi").dropDuplicates([id_col])
    return kept.union(docs.where(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
