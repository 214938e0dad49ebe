"""Turn a table of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import decontamination, packing, secrets, simhash, toxicity
from tickwise.llm.shared import stage_table
from tickwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    return toxicity.remove_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with keys and tokens in their texts replaced."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, laid out in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


# Each stage takes the session, the documents its predecessor kept, and the tables' folder.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is written before the next stage reads it."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        rows = stage_table(stage(spark, rows, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return rows
