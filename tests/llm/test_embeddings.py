from math import comb
from pathlib import Path

import numpy as np

from tickwise.llm import embeddings as E
from tickwise.session import checkpoint_root


def brute(vectors, least=0.9):
    n = len(vectors)
    usable = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    unit = [np.array(v, dtype=np.float32).astype(float) if ok else None for v, ok in zip(vectors, usable)]
    link = lambda i, j: usable[i] and usable[j] and len(unit[i]) == len(unit[j]) and \
        unit[i] @ unit[j] / np.sqrt((unit[i] @ unit[i]) * (unit[j] @ unit[j])) >= least
    near = [[j for j in range(n) if j != i and link(i, j)] for i in range(n)]
    group = list(range(n))
    for _ in range(n):
        new = [min([group[i], *(group[j] for j in near[i])]) for i in range(n)]
        if new == group:
            break
        group = new
    return near, group


def made_up_vectors():
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=64) for _ in range(500)]
    for _ in range(250):
        x = vectors[rng.integers(len(vectors))]
        vectors.append(x + rng.normal(size=64) * rng.uniform(0.05, 0.6) * np.linalg.norm(x) / 8)
    vectors = [v.tolist() for v in vectors]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]], None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63,
                [float("inf")] + [1.0] * 63, [], [1.0, 0.0], [1.0, 0.1], [0.0, -1.0]]
    return vectors


def test_links_and_groups_against_brute_force(spark):
    vectors = made_up_vectors()
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, id string, node int").repartition(3)
    found = {r.vec_id: r for r in E.near_vectors(table).collect()}
    near, group = brute(vectors)
    links = sum(map(len, near))
    assert set(found) == set(range(len(vectors)))
    assert all(found[i].n_links <= len(near[i]) for i in found)
    assert links > 400 and sum(r.n_links for r in found.values()) >= 0.98 * links
    assert sum(found[i].component_id == group[i] for i in found) >= 0.98 * len(found)


def test_repeated_and_null_ids_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (4, None)]
    found = sorted(((r.vec_id, r.n_links, r.component_id) for r in E.near_vectors(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == [(1, 1, 1), (1, 1, 1), (4, 0, 4), (None, 0, None)]
    assert E.near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_wide_vectors_are_found_too(spark):
    rng = np.random.default_rng(5)
    rows, pairs = [], 0
    for n in (64, 384, 768, 1024):
        x, y = (rng.normal(size=(150, n)) for _ in range(2))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (y * x).sum(axis=1, keepdims=True) * x
        y = 0.901 * x + np.sqrt(1 - 0.901 ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        rows += [(len(rows) + i, v.tolist()) for i, v in enumerate([*x, *y])]
    found = {r.vec_id: r.n_links for r in E.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    for k in range(4):
        assert sum(found[300 * k + i] for i in range(150)) >= 0.95 * 150


def near_group(size, seed=7):
    """Made-up vectors around one centre, most of them near each other, and as many far ones."""
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=64)
    near = [(centre + rng.normal(size=64) * rng.uniform(0.1, 0.5)).astype(np.float32).tolist() for _ in range(size)]
    return near + [rng.normal(size=64).astype(np.float32).tolist() for _ in range(size)]


def test_storage_follows_the_rows_not_the_pairs(spark):
    vectors = near_group(1_000)
    staged = lambda: {p: p.stat().st_size for p in Path(checkpoint_root(spark), "tickwise").rglob("*.parquet")}
    before = staged()
    found = E.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"))
    assert found.agg({"n_links": "sum"}).first()[0] > 200_000
    assert sum(size for path, size in staged().items() if path not in before) <= 4 * 256 * len(vectors)


def test_long_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(E, "LONG_LIST", 40)
    vectors = near_group(150)
    found = {r.vec_id: r for r in E.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    near, group = brute(vectors)
    links = sum(map(len, near))
    assert all(found[i].n_links <= len(near[i]) for i in found)
    assert links > 5_000 and sum(r.n_links for r in found.values()) >= 0.98 * links
    assert [found[i].component_id for i in range(len(vectors))] == group


def test_longer_tables_are_met_in_shorter_lists():
    met = []
    for rows in (50_000, 5_000_000):
        combined, turns = E.choose_lists(64, rows, 0.9)
        met.append(rows * turns * 4 / (comb(64, combined) * 2 ** combined))
    assert max(met) <= E.MEETINGS
