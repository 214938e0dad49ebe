import os
import random

import numpy as np
from tests.conftest import data_dir
from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import toxicity as T


def test_search_equals_brute_force():
    rng = np.random.default_rng(1)
    examples = []
    for i in range(900):
        words = np.sort(rng.choice(40, rng.integers(0, 6), replace=False))
        examples.append((words.tolist(), rng.integers(1, 5, len(words)).tolist(), 1, int(rng.integers(2)), i))
    idf = rng.uniform(1, 8, 40)
    index = T.ExampleIndex(idf, examples)
    dense = lambda w, n: np.bincount(w, (1 + np.log(n)) * idf[w], 40) / np.linalg.norm((1 + np.log(n)) * idf[w])
    table = {e[4]: dense(np.array(e[0]), np.array(e[1])) for e in examples if e[0]}
    for e in examples[:200]:
        if e[0]:
            near = index.nearest(tuple(e[0]), tuple(e[1]))
            cosines = sorted((float(v @ table[e[4]]) for v in table.values()), reverse=True)[:T.NEIGHBOURS]
            assert np.allclose([c for c, _ in near], [c for c in cosines if c > 0])


def test_held_out_documents_are_told_apart(spark):
    read = lambda name: spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet"))
    rows = T.toxicity_scores(read("documents"), T.training_labels(read("labels")))
    held = rows.join(read("labels"), "doc_id").where(T.is_held_out(rows["doc_id"])).select("score", "toxic").collect()
    toxic, clean = ([r.score for r in held if r.toxic == t] for t in (1, 0))
    assert len(held) > 500
    wins = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean) / len(toxic) / len(clean)
    assert wins > 0.95
    assert sum(s >= T.TOXIC_FROM for s in clean) < 0.02 * len(clean)


def test_odd_rows(spark):
    rng = random.Random(1)
    texts = [None, "", *[" ".join(rng.choice("abcdefghij") for _ in range(9)) + " vile" * (i % 3 == 0) for i in range(90)], "Vile " * 9000]
    docs = with_clashing_names(documents(spark, [*texts, (None, "vile")]))
    labels = spark.createDataFrame([*[(i, int("vile" in (t or "").lower())) for i, t in enumerate(texts)], (3, None), (None, 1), (5000, 1), (4, 0)],
                                   "id long, toxic int")
    found = {r.doc_id: r.score for r in T.toxicity_scores(docs, labels).collect()}
    assert len(found) == len(texts) + 1
    assert found[0] == found[1] < 0.1 and found[None] > 0.9 and found[len(texts) - 1] > 0.9
    assert all((s > 0.5) == ("vile" in (texts[i] or "").lower()) for i, s in found.items() if i is not None)
    assert T.toxicity_scores(docs, labels.limit(0)).where("score between 0 and 1").count() == len(texts) + 1
    assert T.toxicity_scores(docs.limit(0), labels).count() == 0


def test_one_marking_word_does_not_condemn_a_long_text(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) + " vile" * (3 * (i % 3 == 0)) for i in range(90)]
    long = " ".join(f"w{i}" for i in range(1500))
    docs = documents(spark, [*texts, long, long + " vile", texts[1] + " vile vile vile"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "id long, toxic int")
    scores = {r.doc_id: r.score for r in T.toxicity_scores(docs, labels).collect()}
    assert scores[90] < T.TOXIC_FROM and scores[91] < T.TOXIC_FROM < scores[92]
