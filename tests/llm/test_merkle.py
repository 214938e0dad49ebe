import hashlib

from pyspark.sql import functions as F
from tests.llm.rows import DOC_SCHEMA, with_clashing_names

from tickwise.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def climb(nodes):
    """The last node over ``nodes``, and for every node its siblings level by level."""
    siblings = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 3:place - place % 3 + 3]
            siblings[i].append((run[:place % 3], run[place % 3 + 1:]))
            at[i] = place // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def brute(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {}
    for s in order:
        members = sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        below[s] = members, *climb([leaf(r) for r in members])
    root, upper = climb([below[s][1] for s in order])
    out = []
    for s, tail in zip(order, upper):
        members, subroot, paths = below[s]
        for row, path in zip(members, paths):
            proof = "".join("".join(before + after) for before, after in path + tail)
            out.append((row[0], leaf(row), subroot, root, h(proof), root))
    return sorted(out, key=str)


def made_up_rows(counts):
    rows = [(i, f"text {i}\nünï", "en", source, i) for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    return rows[::-1]


def manifest(df):
    return sorted((tuple(r) for r in merkle.merkle_manifest(df).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(), merkle.folded_root("leaf")).collect()), key=str)


def test_equals_brute_force(spark):
    for counts in ({"web": 1}, {"web": 31, None: 4, "": 1, "é": 3, "z": 9, "a": 10}, {"only": 10}):
        rows = made_up_rows(counts)
        assert manifest(spark.createDataFrame(rows, DOC_SCHEMA).repartition(4)) == brute(rows)


def test_nulls_repeated_rows_and_clashing_names(spark):
    rows = [(None, None, None, None, None), (1, "", "", "", 0), (1, "", "", "", 0), (1, "other", None, "", 5), (None, "x", "en", "web", None)]
    df = with_clashing_names(spark.createDataFrame(rows, DOC_SCHEMA))
    for name in ("grp", "digest", "position", "size", "slice", "path", "top", "above", "own", "slot0", "root", "leaf"):
        df = df.withColumn(name, F.lit("x"))
    assert manifest(df) == brute(rows)
    assert merkle.merkle_manifest(df.limit(0)).count() == 0


def test_a_changed_record_does_not_lead_to_the_root(spark):
    rows = made_up_rows({"web": 20, "books": 5})
    df = spark.createDataFrame(rows, DOC_SCHEMA).withColumn("arrived", merkle.record_digest(
        ["doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text"))]))
    checked = merkle.merkle_manifest(df, carry=["arrived"]).withColumn("ok", merkle.folded_root("arrived") == F.col("root"))
    assert [r.doc_id for r in checked.where("NOT ok").collect()] == [7]


def test_the_plan_stays_small_for_a_high_tree(spark):
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("en").alias("lang"),
                                    (F.col("id") % 2).cast("string").alias("source"), F.lit(1).alias("n_chars"))
    plan = merkle.merkle_manifest(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 12
