"""Fold the batches of a changelog into one snapshot, so that it does not grow with time.

A changelog gets a folder per micro-batch. From time to time the stream that writes it merges
all of them into a snapshot with one row per key. The snapshot counts from the moment it is
listed in ``done``, which happens last: a fold that breaks off changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwise.session import remove_folder
from tickwise.streaming.sinks import BATCH_COLUMN, batch_label, read_changelog, stream_token, write_batch

# Batches after which a stream looks whether folding is due.
FOLD_AFTER = 60


def newest_fold(spark: SparkSession, path: str) -> Row | None:
    """The snapshot in force: its ``number``, its ``folder`` and the last batch it holds of each stream."""
    try:
        return spark.read.parquet(f"{path}-folds/done").orderBy(F.desc("number")).first()
    except AnalysisException:
        return None


def unfolded(spark: SparkSession, path: str, schema: StructType, fold: Row | None) -> DataFrame:
    """Rows of the batches that ``fold`` does not hold; the filter prunes their folders."""
    rows = read_changelog(spark, path, schema)
    for last in fold.upto if fold else []:
        rows = rows.where(~F.col(BATCH_COLUMN).between(last.rsplit("-", 1)[0], last))
    return rows


def read_folded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The snapshot's rows and those written since, with their batch labels."""
    fold = newest_fold(spark, path)
    rows = unfolded(spark, path, schema, fold)
    if fold is None:
        return rows
    stored = StructType([*schema.fields, StructField(BATCH_COLUMN, StringType())])
    return rows.unionByName(spark.read.schema(stored).parquet(fold.folder))


def fold_changelog(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> str:
    """Write ``merge`` of all current rows as the next snapshot; returns its folder."""
    fold = newest_fold(spark, path)
    stream = F.regexp_replace(BATCH_COLUMN, "-[0-9]+$", "")
    newer = unfolded(spark, path, schema, fold).groupBy(stream.alias("stream")).agg(F.max(BATCH_COLUMN).alias("last")).collect()
    upto = {last.rsplit("-", 1)[0]: last for last in (fold.upto if fold else [])} | {r.stream: r["last"] for r in newer}
    number = fold.number + 1 if fold else 0
    folder = f"{path}-folds/snapshot-{number:09d}"
    merge(read_folded(spark, path, schema)).write.mode("overwrite").parquet(folder)
    done = spark.createDataFrame([(number, folder, sorted(upto.values()))], "number long, folder string, upto array<string>")
    done.coalesce(1).write.mode("append").parquet(f"{path}-folds/done")
    return folder


def folding_writer(path: str, checkpoint: str, merge: Callable[[DataFrame], DataFrame],
                   prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch, after: int = FOLD_AFTER):
    """``foreachBatch`` function that writes each batch's ``prepare``d rows and folds them when due.

    Folding waits until the new rows are half as many as the snapshot's, so all rewriting
    together stays in proportion to what is written. What a fold replaces is deleted at the
    next one, when readers are done with it; files of an earlier run are left alone.
    """
    token = stream_token(checkpoint)
    written: list[str] = []
    snapshots: list[str] = []
    unused: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, label = batch.sparkSession, batch_label(token, batch_id)
        rows = prepare(batch)
        write_batch(rows, path, label)
        written.append(f"{path}/{BATCH_COLUMN}={label}")
        if len(written) % after:
            return
        fold = newest_fold(spark, path)
        if fold and 2 * unfolded(spark, path, rows.schema, fold).count() < spark.read.parquet(fold.folder).count():
            return
        folder = fold_changelog(spark, path, rows.schema, merge)
        for old in unused:
            remove_folder(spark, old)
        unused[:] = written + snapshots
        written.clear()
        snapshots[:] = [folder]

    return write
