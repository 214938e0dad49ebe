"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.decontamination import words_of
from tickwise.llm.shared import small_batches, stage_table
from tickwise.sources.tables import read_table

# Labelled examples that are searched at most, taken by a hash of their id.
MAX_EXAMPLES = 20_000
# Words of the vectors: in so many examples at least, with such a chi-square value between
# word and label, and in toxic examples for the most part; the strongest so many.
MIN_EXAMPLES, MIN_CHI_SQUARE, MAX_WORDS = 5, 25.0, 4_000
NEIGHBOURS = 15
# What every other word of a text weighs in the length of its vector, and the weight of the
# base rate beside the neighbours' votes.
ORDINARY_WEIGHT, BASE_WEIGHT = 0.65, 0.5
TOXIC_FROM = 0.3
BLOCK = 64


class ExampleIndex:
    """Block-max inverted index of labelled TF-IDF vectors, for exact cosine search.

    Examples are numbered so that like ones are close and cut into blocks of ``BLOCK``. For
    every word the index holds the postings by block and the largest weight in each block.
    A query sums these maxima to bound each block's best cosine, opens blocks in falling
    order of that bound, and stops when no closed block can beat the neighbours found.
    Examples with one and the same vector are one entry with their count.
    """

    def __init__(self, idf: np.ndarray, examples: list[tuple]):
        """``examples``: (words, counts, rows, toxic rows, one id, length of other words) per distinct vector."""
        self.idf = idf
        plain = [e for e in examples if not len(e[0])]
        rows, toxic = sum(e[2] for e in plain), sum(e[3] for e in plain)
        self.base = (toxic + 0.5) / (rows + 1)
        vectors = [(*self.vector(np.array(e[0]), np.array(e[1]), *e[5:]), e) for e in examples if len(e[0])]
        vectors.sort(key=lambda v: (int(v[0][np.argmax(v[1])]), v[0].tolist(), v[1].tolist()))
        self.rows = np.array([v[2][2] for v in vectors], dtype=float)
        self.toxic = np.array([v[2][3] for v in vectors], dtype=float)
        self.ids = [v[2][4] for v in vectors]
        self.blocks = -(-len(vectors) // BLOCK)
        self.most = np.zeros((len(idf), self.blocks), dtype=np.float32)
        self.postings: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        lists: dict[tuple[int, int], list] = {}
        for n, (words, weights, _) in enumerate(vectors):
            for w, x in zip(words.tolist(), weights.tolist()):
                lists.setdefault((w, n // BLOCK), []).append((n % BLOCK, x))
        for (w, b), found in lists.items():
            at, x = zip(*found)
            self.postings[w, b] = np.array(at), np.array(x)
            self.most[w, b] = np.nextafter(np.float32(max(x)), np.float32(2))
        self.nearest = lru_cache(maxsize=20_000)(self._nearest)

    def vector(self, words: np.ndarray, counts: np.ndarray, others: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The words' weights in a vector of length one that also holds ``others``."""
        weights = (1 + np.log(counts)) * self.idf[words]
        return words, weights / np.sqrt(weights @ weights + others * ORDINARY_WEIGHT ** 2)

    def _nearest(self, words: tuple, counts: tuple) -> list[tuple[float, int]]:
        """The ``NEIGHBOURS`` entries of highest cosine above zero, nearest first."""
        terms, weights = self.vector(np.array(words), np.array(counts))
        bounds = weights @ self.most[terms]
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable").tolist():
            if bounds[b] <= 0 or len(best) == NEIGHBOURS and bounds[b] < best[-1][0]:
                break
            cosine = np.zeros(BLOCK)
            for w, q in zip(terms.tolist(), weights.tolist()):
                if (found := self.postings.get((w, b))) is not None:
                    cosine[found[0]] += q * found[1]
            best += [(float(cosine[i]), b * BLOCK + i) for i in np.flatnonzero(cosine > 0).tolist()]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:NEIGHBOURS]
        return best

    def score(self, words: tuple, counts: tuple, others: float = 0.0) -> tuple[float, list[tuple[float, int]]]:
        """Votes of the neighbours, weighted by squared cosine, with the share of toxic rows
        among examples without any of the words as one more vote.

        The text's other words shorten all its cosines alike, so they don't change who is nearest.
        """
        near = self.nearest(words, counts) if words else []
        if near and others:
            share = np.linalg.norm(self.vector(np.array(words), np.array(counts), others)[1])
            near = [(c * float(share), n) for c, n in near]
        at = [n for _, n in near]
        weight = np.array([c * c for c, _ in near]) * np.log1p(self.rows[at])
        share = self.toxic[at] / self.rows[at]
        return float((weight @ share + BASE_WEIGHT * self.base) / (weight.sum() + BASE_WEIGHT)), near


def telling_words(examples: DataFrame) -> list[bytes]:
    """Words that mark toxic texts, from ``examples`` (``text`` binary, ``toxic``)."""
    def run(batches):
        for batch in batches:
            seen: Counter = Counter()
            marked: Counter = Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(words_of(text or b""))
                seen.update(words)
                if toxic:
                    marked.update(words)
            yield pa.RecordBatch.from_arrays([
                pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64()),
                pa.array([marked[w] for w in seen], pa.int64())], ["word", "n", "n_toxic"])

    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return []
    rate = toxic / total
    counts = examples.mapInArrow(run, "word binary, n long, n_toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    expected = F.col("n") * rate
    chi = F.pow(F.col("n_toxic") - expected, 2) / (expected * (1 - rate))
    rows = counts.where((F.col("n") >= MIN_EXAMPLES) & (2 * F.col("n_toxic") > F.col("n")) & (chi >= MIN_CHI_SQUARE))
    return [bytes(r.word) for r in rows.select("word", chi.alias("chi")).orderBy(F.desc("chi"), "word").limit(MAX_WORDS).collect()]


def word_counts(text: bytes | None, place: dict[bytes, int]) -> tuple[tuple[int, ...], tuple[int, ...], float]:
    """The numbers of the telling words in a text, rising, how often each occurs, and the
    squared length of the vector of all other words."""
    words = Counter(words_of(text or b""))
    held = sorted((place[w], words.pop(w)) for w in words.keys() & place.keys())
    others = 1 + np.log(np.fromiter(words.values(), float, len(words)))
    return tuple(w for w, _ in held), tuple(n for _, n in held), float(others @ others)


class Examples:
    """What was learnt from labelled rows of ``docs``, and the word counts of all its rows."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, max_examples: int):
        spark = docs.sparkSession
        small_batches(spark)
        kind = docs.schema[id_col].dataType.simpleString()
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        known = labels.select(F.col("id").alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
        # At most max_examples ids and labels, so the join can send them to every task.
        chosen = F.broadcast(stage_table(known.orderBy(F.xxhash64("id"), "id").limit(max_examples), "toxicity-examples"))
        words = telling_words(stage_table(rows.join(chosen, "id").select("text", "toxic"), "toxicity-texts"))
        number = spark.sparkContext.broadcast({w: i for i, w in enumerate(words)})

        def count(batches):
            place = number.value
            for batch in batches:
                found = [word_counts(t, place) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([w for w, _, _ in found], pa.list_(pa.int32())),
                    pa.array([n for _, n, _ in found], pa.list_(pa.int32())), pa.array([o for _, _, o in found], pa.float64())],
                    ["id", "words", "counts", "others"])

        vectors = stage_table(spread_for_cpu(rows).mapInArrow(count, f"id {kind}, words array<int>, counts array<int>, others double"), "toxicity-vectors")
        total = vectors.count()
        held = dict(vectors.select(F.explode("words").alias("w")).groupBy("w").count().collect())
        idf = np.log((total + 1) / (np.array([held.get(i, 0) for i in range(len(words))], dtype=float) + 1)) + 1
        # Examples without telling words only count towards the base rate, so they are one entry.
        others = F.when(F.size("words") > 0, F.col("others")).otherwise(0.0).alias("others")
        examples = vectors.join(chosen, "id").groupBy("words", "counts", others).agg(F.count("*"), F.sum("toxic"), F.min("id")).select(
            "words", "counts", "count(1)", "sum(toxic)", "min(id)", "others")
        self.vectors, self.number = vectors, number
        self.index = spark.sparkContext.broadcast((idf, [tuple(r) for r in examples.collect()]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``(id, score, evidence)`` per row of ``docs``: likeness to labelled toxic examples.

    ``labels`` (``id``, ``toxic`` 0 or 1) names rows of ``docs`` to learn from; at most
    ``max_examples`` are used, chosen by a hash of the id. A text's vector holds all its words.
    Texts are likened by those that mark toxic examples, whose document frequencies are counted
    over all of ``docs``; the others add to the vector's length, so a marking word weighs less
    the more it is surrounded by. Each text is compared by exact cosine with all examples, and
    the nearest vote by likeness. ``evidence`` lists the nearest ones (id, cosine, share of toxic rows).

    A text without such words, empty or NULL, gets the share of toxic rows among examples
    without them. Labels that are NULL or name no row are ignored, of several for one id the
    greatest counts. Without both labels every score is 0.5 or that share.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    known = Examples(docs, labels, id_col, text_col, max_examples)
    index = known.index

    def score(batches):
        search = ExampleIndex(*index.value)
        for batch in batches:
            out = [search.score(tuple(w), tuple(n), o) for w, n, o in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            near = [[{"id": search.ids[n], "cosine": c, "toxic": search.toxic[n] / search.rows[n]} for c, n in e[:3]] for _, e in out]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([s for s, _ in out], pa.float64()),
                pa.array(near, pa.list_(pa.struct([("id", batch.schema.field(0).type), ("cosine", pa.float64()), ("toxic", pa.float64())])))],
                ["id", "score", "evidence"])

    return known.vectors.mapInArrow(score, f"id {kind}, score double, evidence array<struct<id: {kind}, cosine: double, toxic: double>>") \
        .withColumnRenamed("id", id_col)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~is_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "toxic")


def remove_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those scored as toxic, all columns kept.

    Every row is scored where it lies, so nothing is shuffled and NULL or repeated ids make
    no difference.
    """
    known = Examples(docs, training_labels(labels), id_col, text_col, MAX_EXAMPLES)
    index, number = known.index, known.number

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search, place = ExampleIndex(*index.value), number.value
        for batch in texts:
            yield pd.Series([search.score(*word_counts(t, place))[0] for t in batch], dtype=float)

    return docs.where(score(F.col(text_col).cast("binary")) < TOXIC_FROM)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with its nearest labelled examples."""
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), training_labels(read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
