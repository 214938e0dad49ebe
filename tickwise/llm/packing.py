"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import json
import os
import re
from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.shared import small_batches
from tickwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# Costs in tokens of padding: of a cut inside a sentence, of one between two sentences of
# a document, and of every sequence, so that short ones are made only where they save padding.
INSIDE_SENTENCE, BETWEEN_SENTENCES, PER_SEQUENCE = 16, 2, 32
# A sentence longer than this many tokens may be cut at every such step.
LONGEST_UNCUT = 256
# Cuts are planned over this many tokens at once; the last sequences of a plan are planned
# again with what follows them.
PLAN_TOKENS, PLANNED_AGAIN = 400_000, 8

# The word split of byte-level BPE vocabularies of this family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unbroken runs of this length go through the slower encoder, whose merging time does not
# grow with the square of a run.
LONG_RUN = re.compile(r"\S{2000}|\s{2000}")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Encoder:
    """Token ids of texts by a byte-level BPE file of the ``tokenizers`` library.

    Ranks are read from the file and run by ``tiktoken``, which gives the same ids several
    times faster. Texts that name a special token are left to ``tokenizers``, which gives
    the name that token's id.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.special = special = {t["content"] for t in model["added_tokens"]}
        characters = byte_characters()
        ranks = {bytes(characters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(definition)
        # Tokens after which a sentence or line is over.
        self.closing = np.zeros(max(ranks.values()) + 2, dtype=bool)
        for token, i in ranks.items():
            self.closing[i] = token[-1:] in b".!?\n" or token.rstrip()[-1:] in (b".", b"!", b"?")

    def encode(self, text: str) -> np.ndarray:
        if LONG_RUN.search(text) or any(name in text for name in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.array(self.fast.encode_ordinary(text), dtype=np.uint32)


def plan_cuts(places: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """Cut places of the cheapest division of a token stream into sequences.

    ``places`` are the sorted places where the stream may be cut, from its start to its
    end, no two further apart than ``size``; ``penalty`` is what a cut there costs. A
    sequence costs its padding up to ``size``, or none if its length is a power of two.
    The least cost up to a place comes from a queue of earlier places, kept in rising cost,
    and from the places a power of two before it.
    """
    n = len(places)
    ends, begins = [], []
    for k in range(size.bit_length()):
        if 1 << k <= size:
            at = np.searchsorted(places, places - (1 << k))
            hit = np.flatnonzero((places[at] == places - (1 << k)) & (at < np.arange(n)))
            ends.append(hit)
            begins.append(at[hit])
    ends, begins = np.concatenate(ends), np.concatenate(begins)
    order = np.argsort(ends, kind="stable")
    ends, begins = [*ends[order].tolist(), n], begins[order].tolist()
    place, extra = places.tolist(), (penalty + PER_SEQUENCE).tolist()
    cost, back, link = [0.0] * n, [0] * n, 0
    queue = deque([(place[0], place[0], 0)])
    for i in range(1, n):
        here = place[i]
        while queue[0][1] < here - size:
            queue.popleft()
        best, origin = queue[0][0] + size - here, queue[0][2]
        while ends[link] == i:
            if cost[begins[link]] < best:
                best, origin = cost[begins[link]], begins[link]
            link += 1
        cost[i], back[i] = best + extra[i], origin
        rank = cost[i] + here
        while queue and queue[-1][0] >= rank:
            queue.pop()
        queue.append((rank, here, i))
    cuts, i = [], n - 1
    while i:
        cuts.append(place[i])
        i = back[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of documents may be cut, and the penalty of each place."""
    sentence = np.flatnonzero(closing[np.minimum(ids, len(closing) - 1)]) + 1
    places = np.union1d(np.append(sentence, 0), doc_ends)
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONGEST_UNCUT)
    inner = [np.arange(places[i] + LONGEST_UNCUT, places[i + 1], LONGEST_UNCUT) for i in long]
    inner = np.concatenate(inner) if inner else np.zeros(0, dtype=np.int64)
    every = np.union1d(places, inner)
    penalty = np.full(len(every), float(BETWEEN_SENTENCES))
    penalty[np.isin(every, inner, assume_unique=True)] = INSIDE_SENTENCE
    penalty[np.searchsorted(every, doc_ends)] = 0
    return every, penalty


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in training sequences of at most ``sequence_tokens`` tokens.

    Each document is its token ids and ``end_id``. Documents keep their order in the input;
    a dynamic programme over document and sentence ends chooses the cuts that cost
    least padding and fewest broken sentences. Every input partition is packed where it
    lies, in bounded stretches, so nothing is shuffled.

    One row per piece: ``id``, ``start`` (tokens of the document before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. NULL and empty texts are the end id alone. Repeated rows
    are packed as often as they occur, rows with a NULL id too.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, token_ids binary, doc_tokens long, "
              "sequence_id long, offset long")

    def run(batches):
        encoder = Encoder(definition.value)
        base, made = TaskContext.get().partitionId() << 33, 0
        held: list[tuple] = []  # (id, start, ids, doc_tokens)

        def flush(last: bool):
            nonlocal held, made
            if not held:
                return None
            stream = np.concatenate([h[2] for h in held])
            ends = np.cumsum([len(h[2]) for h in held])
            cuts = plan_cuts(*cut_places(stream, ends, encoder.closing), sequence_tokens)
            if not last:
                cuts = cuts[:-PLANNED_AGAIN]
            out, begin, doc, doc_at = [], 0, 0, 0
            for cut in cuts:
                at = begin
                while at < cut:
                    name, start, ids, total = held[doc]
                    upto = min(cut, doc_at + len(ids))
                    out.append((name, start + at - doc_at, upto - at, ids[at - doc_at:upto - doc_at].tobytes(),
                                total, base + made, at - begin))
                    at = upto
                    if at == doc_at + len(ids):
                        doc, doc_at = doc + 1, at
                begin, made = cut, made + 1
            rest = held[doc:]
            if rest and begin > doc_at:
                name, start, ids, total = rest[0]
                rest[0] = (name, start + begin - doc_at, ids[begin - doc_at:], total)
            held = rest
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)], schema=pa.schema(list(zip(names, types))))

        names, types, waiting = [c.split()[0] for c in schema.split(", ")], [], 0
        for batch in batches:
            types = types or [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            for name, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encoder.encode(text or ""), np.uint32(end_id))
                held.append((name, 0, ids, len(ids)))
                waiting += len(ids)
                if waiting >= PLAN_TOKENS:
                    yield flush(False)
                    waiting = sum(len(h[2]) for h in held)
        if held:
            yield flush(True)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    The tokenizer is read from the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = pack_documents(read_table(spark, tables_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
