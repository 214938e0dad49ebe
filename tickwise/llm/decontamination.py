"""Benchmark decontamination: find evaluation passages inside training documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import small_batches, stage_table
from tickwise.sources.tables import read_table

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many lies in a benchmark window.
CONTAMINATED_ONE_IN = 20
# Size of the index broadcast at once, in bytes; a larger benchmark is searched in several passes.
BROADCAST_BYTES = 128_000_000
# What the index holds per window, and per distinct word beside the word itself.
WINDOW_BYTES, WORD_BYTES_HELD = 16, 180

# Words are runs of ASCII letters and digits and of all bytes above ASCII, in lower case.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MIX = np.uint64(0x9E3779B97F4A7C15)

HITS = "array<struct<start: bigint, end: bigint>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class WindowIndex:
    """Hash set of the word windows of benchmark items.

    The items' words are kept once, as numbers in one row. For each window length there are
    the rolling hashes of all windows, sorted, and beside each its place in that row, where
    the words can be compared and the item looked up.
    """

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        rows = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)] for _, text in items]
        self.items = [item for item, _ in items]
        self.ends = np.cumsum([len(r) for r in rows])
        self.row = np.fromiter((n for r in rows for n in r), np.uint32, sum(map(len, rows)))
        lengths = np.array([min(window_words, len(r)) for r in rows], dtype=np.int64)
        self.windows = {}
        for size in np.unique(lengths[lengths > 0]).tolist():
            at = np.concatenate([np.arange(end - len(rows[i]), end - size + 1, dtype=np.uint32)
                                 for i, end in enumerate(self.ends.tolist()) if lengths[i] == size])
            hashes = self.rolled(self.row, at, size)
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], at[order]

    @staticmethod
    def rolled(row: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words that begin at the places ``at``."""
        out = np.zeros(len(at), dtype=np.uint64)
        for i in range(size):
            out = (out + row[at + i]) * MIX
        return out

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Word count, merged word ranges inside benchmark windows, and the items found."""
        words = words_of(text)
        number = self.numbers.get
        row = np.array([number(w, 0) for w in words], dtype=np.uint32)
        unknown = np.concatenate([[0], np.cumsum(row == 0)])
        ranges, items = [], set()
        for size, (hashes, places) in self.windows.items():
            if len(row) < size:
                continue
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(at):
                continue
            rolled = self.rolled(row, at, size)
            first = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            hit = hashes[first] == rolled
            last = np.searchsorted(hashes, rolled[hit], "right")
            for i, a, b in zip(at[hit].tolist(), first[hit].tolist(), last.tolist()):
                same = (self.row[places[a:b, None] + np.arange(size)] == row[i:i + size]).all(axis=1)
                if same.any():
                    ranges.append((i, i + size))
                    items.update(np.searchsorted(self.ends, places[a:b][same], "right").tolist())
        return len(words), merge_ranges(ranges), sorted({self.items[i] for i in items})


def index_bytes(text: bytes) -> int:
    """About what an item adds to the index, if no other has its words."""
    words = words_of(text)
    return WINDOW_BYTES * len(words) + sum(WORD_BYTES_HELD + len(w) for w in set(words))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint ranges covering the same numbers."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_slices(benchmark: DataFrame, item_col: str, text_col: str, limit: int):
    """Items as lists ``(item, text)`` whose index takes at most ``limit`` bytes, or one item each."""
    held, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))
    for item, text in rows.where(F.col(text_col).isNotNull() & F.col(item_col).isNotNull()).toLocalIterator():
        more = index_bytes(bytes(text))
        if held and size + more > limit:
            yield held
            held, size = [], 0
        held.append((item, bytes(text)))
        size += more
    if held:
        yield held


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                   broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(id, n_words, hits, items)`` per row of ``docs``.

    ``hits`` are disjoint word ranges that lie in windows of ``window_words`` consecutive
    words of a benchmark item (an item with fewer words is one window); ``items`` are the
    ids, as sorted strings, of the items with such windows. The benchmark's windows are
    broadcast as a hash set, in slices of bounded size; documents are scanned where they
    lie, and each hash hit is checked word by word. NULL and wordless texts have no words
    and no hits; items with NULL id or text are left out; repeated rows count like others.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = spread_for_cpu(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))) \
        .select("id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"),
                F.array().cast("array<string>").alias("items"))
    schema = rows.schema

    def scan(shared, last):
        def run(batches):
            index = shared.value
            for batch in batches:
                ids, texts, _, hits, items = batch.columns
                out = [index.find(t or b"") for t in texts.to_pylist()]
                ranges = [merge_ranges([*((h["start"], h["end"]) for h in old), *new])
                          for old, (_, new, _) in zip(hits.to_pylist(), out)]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.nulls(len(ids), pa.binary()) if last else texts, pa.array([n for n, _, _ in out], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in r] for r in ranges],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted({*old, *new}) for old, (_, _, new) in zip(items.to_pylist(), out)],
                             pa.list_(pa.string())),
                ], ["id", "text", "n_words", "hits", "items"])
        return run

    slices = benchmark_slices(benchmark, item_col, item_text_col, broadcast_bytes)
    now = next(slices, [])
    while True:
        following = next(slices, None)
        shared = spark.sparkContext.broadcast(WindowIndex(now, window_words))
        rows = rows.mapInArrow(scan(shared, following is None), schema)
        if following is None:
            return rows.select(F.col("id").alias(id_col), "n_words", "hits", "items")
        rows, now = stage_table(rows, "benchmark-scan"), following


def hit_words(hits: Column | str = "hits") -> Column:
    """Number of words inside the ranges."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones, all columns kept.

    Every row is judged by its own text while it is scanned, so nothing is shuffled and
    NULL or repeated ids make no difference.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    hits = benchmark_hits(rows, benchmark, "row", "text")
    return hits.where(~is_contaminated(hit_words(), F.col("n_words"))).select("row.*")


def remove_hit_text(text: str | None, hits: list[tuple[int, int]]) -> str | None:
    """``text`` without the given word ranges, each cut from its first word to its last."""
    if not text or not hits:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for a, b in hits:
        out.append(text[at:words[a][0]])
        at = words[b - 1][1]
    return "".join([*out, text[at:]])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, and the verdict."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
    ).withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))
