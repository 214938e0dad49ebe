"""Merkle manifest of a dataset: one root digest, and for every record the proof that leads to it.

Records are leaves. Within a group (such as a source) every three neighbours become one node
until one is left; the groups' last nodes are joined in the same way. A level is built by a
pivot: conditional aggregates spread a node's children over one column per slot. The columns
together give the node's digest, and all but a child's own give its siblings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.shared import numbered, stage_table

FANOUT = 3
SLOTS = [f"slot{k}" for k in range(FANOUT)]
# Levels of the tree that one query plan goes down.
LEVELS_PER_PLAN = 4
RECORD_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: Iterable[str | Column]) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and the value; ``-`` if NULL."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def grown(nodes: DataFrame, purpose: str) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (``grp``, ``position``, ``size``, ``digest``) and each group's last node.

    A level has one row per parent with its children's digests in the slot columns. ``top``
    tells the level on which a group's last node lies. The last nodes are written once, since
    paths start from them on every level.
    """
    levels, tops = [], [nodes.where("size = 1").select("grp", "digest", F.lit(0).alias("top"))]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slots = [F.max(F.when(F.col("position") % FANOUT == k, F.col("digest"))).alias(c) for k, c in enumerate(SLOTS)]
        parents = nodes.where("size > 1").groupBy(
            "grp", F.floor(F.col("position") / FANOUT).alias("position"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(*slots)
        nodes = stage_table(parents.withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256)), f"{purpose}-{len(levels)}")
        levels.append(nodes)
        tops.append(nodes.where("size = 1").select("grp", "digest", F.lit(len(levels)).alias("top")))
        largest = -(-largest // FANOUT)
    return levels, stage_table(reduce(DataFrame.union, tops), f"{purpose}-last")


def with_own_siblings(own: Column) -> Column:
    """``path`` lengthened by the siblings in slot order before and after slot ``own``."""
    before = F.concat_ws("", *[F.when(own > k, F.col(c)) for k, c in enumerate(SLOTS)])
    after = F.concat_ws("", *[F.when(own < k, F.col(c)) for k, c in enumerate(SLOTS)])
    return F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), F.col("path"))


def with_paths(nodes: DataFrame, levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, their siblings level by level, and ``above`` of their group.

    ``tops`` has each group's ``grp``, ``top``, ``path`` (from its last node on) and ``above``.
    Paths go down from parent to child, so a level costs a join of its own size. They are
    written every ``LEVELS_PER_PLAN`` levels, which bounds the plans that the driver holds.
    """
    def last_nodes(level):
        return tops.where(F.col("top") == level).select("grp", F.lit(0).cast("long").alias("position"), "path", "above")

    known = last_nodes(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        parents = levels[level].select("grp", "position", *SLOTS).join(known, ["grp", "position"])
        if level:
            children = parents.withColumn("own", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1)))).where(
                F.array(*SLOTS)[F.col("own")].isNotNull())
            known = children.select("grp", (F.col("position") * FANOUT + F.col("own")).alias("position"),
                                    with_own_siblings(F.col("own")).alias("path"), "above").union(last_nodes(level))
            if level % LEVELS_PER_PLAN == 0:
                known = stage_table(known, "merkle-paths")
    alone = nodes.where("size = 1").join(last_nodes(0).drop("position"), "grp")
    if not levels:
        return alone
    own = F.col("position") % FANOUT
    joined = nodes.where("size > 1").withColumn("_parent", F.floor(F.col("position") / FANOUT)).join(
        parents.withColumnRenamed("position", "_parent"), ["grp", "_parent"])
    return joined.withColumn("path", with_own_siblings(own)).select(*alone.columns).union(alone)


def merkle_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                    fields: Sequence[str] = RECORD_FIELDS, carry: Sequence[str] = ()) -> DataFrame:
    """``(id, leaf, subroot, root, path)`` per row of ``docs``, and the columns named in ``carry``.

    Leaves are ordered by group (NULL first) and id (NULL first); rows with one id by their
    digest, so the stored order never matters. ``path`` lists, from the leaf to the root, the
    digests of the siblings before and after the own node. No group is held in one task. An
    empty table has no root and gives no rows.
    """
    leaves = docs.select(F.coalesce(F.concat(F.lit("1"), F.col(group_col).cast("string")), F.lit("0")).alias("grp"),
                         F.col(id_col).alias("id"), record_digest(fields).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    leaves = numbered(leaves, "grp", [F.col("id").asc_nulls_first(), "digest"], "merkle-leaves")
    levels, subroots = grown(leaves, "merkle-groups")

    roots = numbered(subroots.select(F.lit("").alias("grp"), F.col("grp").alias("member"), "digest", "top"), "grp", ["member"], "merkle-roots")
    upper, root = grown(roots, "merkle-top")
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    placed = with_paths(roots, upper, root.select("grp", "top", no_path.alias("path"), F.col("digest").alias("above")))
    tops = stage_table(placed.select(F.col("member").alias("grp"), "top", "path",
                                     F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root")).alias("above")), "merkle-tops")
    return with_paths(leaves, levels, tops).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "above.subroot", "above.root", "path", *[f"carried.{c}" for c in carry])


def folded_root(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that ``leaf`` leads to along its siblings; equals the manifest's root if the record is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings on the path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), ""), 256)
