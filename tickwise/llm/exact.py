"""Exact duplicates: equal texts get one identity, built by naming blocks with integers.

A text, without its white space, is cut into blocks of fixed size. Distinct blocks are
sorted and numbered, then adjacent pairs of numbers are numbered in turn, until one number
stands for the whole text. Two texts share it exactly if they are equal, and only short keys
travel between tasks after the first step. All work runs in Spark's own functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.shared import stage_table
from tickwise.sources.tables import read_table

BLOCK_BYTES = 4096
# Space, tab, line feed, vertical tab, form feed and carriage return do not tell texts apart.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def blocks_of(text: Column, size: int) -> Column:
    """The UTF-8 bytes of ``text`` as an array of blocks; an empty text is one empty block."""
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(text) / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: data.substr((i * size + 1).cast("int"), F.lit(size)))


def block_key(block: Column, salt: int) -> Column:
    """Two independent 64-bit hashes of a block, by which it travels in place of its bytes."""
    return F.struct(F.xxhash64(F.lit(salt), block).alias("x"), F.xxhash64(block, F.lit(~salt)).alias("y"))


def settled_salt(texts: DataFrame, size: int) -> int:
    """A salt with which no two different blocks of ``texts`` (``plain``) share their key.

    Proven by grouping the blocks themselves; copies are dropped before the shuffle.
    """
    for salt in count():
        blocks = texts.select(F.explode(blocks_of(F.col("plain"), size)).alias("block")).select(
            block_key(F.col("block"), salt).alias("key"), "block").select("key.x", "key.y", "block").distinct()
        if blocks.groupBy("x", "y").count().where("count > 1").isEmpty():
            return salt


def with_names(parts: DataFrame) -> DataFrame:
    """``parts`` with the integer ``name`` that equal pairs ``(x, y)``, and only they, share."""
    names = parts.select("x", "y").distinct().orderBy("x", "y").withColumn("name", F.monotonically_increasing_id())
    # Written first: Spark splits a pair that very many texts share only between plain sides of a join.
    return parts.join(stage_table(names, "block-names"), ["x", "y"]).drop("x", "y")


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(row, id, chars, sha, level, name)`` per row: rows with equal texts, white space aside,
    share ``level`` and ``name``, and no others do.

    ``chars`` counts the code points of the original text, ``sha`` is the SHA-256 of the text
    without white space.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"),
                        without_white_space(F.col(text_col)).alias("plain"))
    salt = settled_salt(texts, block_bytes)
    about = F.struct(F.monotonically_increasing_id().alias("row"), "id", "chars", F.sha2("plain", 256).alias("sha"))
    keys = F.transform(blocks_of(F.col("plain"), block_bytes), lambda b: block_key(b, salt))
    parts = stage_table(texts.select(about.alias("about"), keys.alias("keys")).select(
        "about.row", F.when(F.size("keys") > 0, F.size("keys")).alias("parts"), "about", F.posexplode("keys").alias("at", "key"),
    ).select("row", "parts", "at", F.when(F.col("at") == 0, F.col("about")).alias("about"), "key.x", "key.y"), "text-blocks")
    done = []
    for level in count():
        named = stage_table(with_names(parts), f"text-names-{level}")
        done.append(named.where("parts = 1").select("about.*", F.lit(level).alias("level"), "name"))
        left = named.where("parts > 1")
        if left.isEmpty():
            break
        # An odd last part stands alone; no name is -1.
        second = F.col("at") % 2 == 1
        parts = left.groupBy("row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.floor(F.col("at") / 2).alias("at")).agg(
            F.first("about", ignorenulls=True).alias("about"), F.max(F.when(~second, F.col("name"))).alias("x"),
            F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("y"))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Texts are equal if they match after white space is deleted. Of equal texts the one with
    the most code points in its original form stays, then the one with the smallest id; a NULL
    id comes last. Of rows that agree in all this, one stays. NULL texts count as empty, and
    empty texts equal each other. Other columns are ignored.
    """
    rows = text_identities(docs, id_col, text_col, block_bytes)
    best = F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("id").isNull().alias("nameless"), "id", "row"))
    groups = stage_table(rows.groupBy("level", "name").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")), "equal-texts")
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; ids must be unique."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept"))
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stays for every document, by exact equality of texts."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
