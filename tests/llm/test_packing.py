import os
import random

import numpy as np
from tests.llm.rows import documents, with_clashing_names
from tokenizers import Tokenizer

from tickwise.llm import packing as P

FILE = os.path.join(os.environ["TOKENIZER_DIR"], P.TOKENIZER_FILE)


def brute_cost(places, penalty, size):
    cost = [0.0]
    for i in range(1, len(places)):
        options = []
        for j in range(i):
            n = int(places[i] - places[j])
            if n <= size:
                options.append(cost[j] + (0 if n & (n - 1) == 0 else size - n))
        cost.append(min(options) + penalty[i] + P.PER_SEQUENCE)
    return cost[-1]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for size in (16, 24):
        for _ in range(60):
            places = np.concatenate([[0], np.cumsum(rng.integers(1, 12, rng.integers(1, 40)))])
            penalty = rng.integers(0, 5, len(places)).astype(float)
            cuts = [0, *P.plan_cuts(places, penalty, size)]
            assert cuts[-1] == places[-1]
            spent = 0
            for a, b in zip(cuts, cuts[1:]):
                n = b - a
                assert 0 < n <= size
                spent += (0 if n & (n - 1) == 0 else size - n) + penalty[list(places).index(b)] + P.PER_SEQUENCE
            assert spent == brute_cost(places, penalty, size)


def test_ids_are_those_of_the_tokenizer_file():
    with open(FILE, encoding="utf-8") as f:
        encoder = P.Encoder(f.read())
    plain = Tokenizer.from_file(FILE)
    for text in ["", "Hello, wörld!\n\n  it's <|endoftext|> 12345 ", "a" * 9000, " " * 5000 + "x", "日本語 テキスト \x00", "'S it'LL 3½ ²"]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(4)
    texts = [None, "", "word " * 30_000, *[" ".join(f"Text {rng.random()}." for _ in range(rng.randrange(200))) for _ in range(150)]]
    docs = with_clashing_names(documents(spark, [*texts, (3, texts[3])])).coalesce(2)
    rows = P.pack_documents(docs, FILE).collect()
    plain = Tokenizer.from_file(FILE)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert len(r.token_ids) == 4 * r.length > 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc[i], key=lambda r: (r.start, r.sequence_id, r.offset))
        if i == 3:
            assert sum(p.length for p in pieces) == 2 * len(ids)
            continue
        assert [p.start for p in pieces] == np.cumsum([0, *[p.length for p in pieces]])[:-1].tolist()
        assert np.frombuffer(b"".join(p.token_ids for p in pieces), "<u4").tolist() == ids
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    padding = total = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        lengths = [p.length for p in pieces]
        assert [p.offset for p in pieces] == np.cumsum([0, *lengths])[:-1].tolist()
        n = sum(lengths)
        assert n <= 2048
        total += n
        padding += 0 if n & (n - 1) == 0 else 2048 - n
    assert padding < 0.01 * total
    assert P.pack_documents(docs.limit(0), FILE).count() == 0
