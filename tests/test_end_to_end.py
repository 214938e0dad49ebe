"""Frames published to the topic and loaded back equal the batch backfill of the same frames."""

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import frames as FR
from tickwise.operators import records as RC
from tickwise.plans import ingest
from tickwise.plans.ingest import publish_feed_job
from tickwise.schemas import TICK_COLUMNS
from tickwise.session import configure, new_work_dir
from tickwise.sources.feed import read_frames
from tickwise.sources.topic import last_outcomes


def test_publish_then_load_equals_backfill(spark):
    configure(spark)
    base = data_dir("odd")
    frames = read_frames(spark, f"{base}/feed_frames.parquet")
    work = new_work_dir(spark, "publish_load")
    publish_feed_job(frames, f"{work}/topic", f"{work}/quarantine")
    topic = spark.read.parquet(f"{work}/topic")
    registry = spark.read.parquet(f"{base}/schema_versions.parquet")
    loaded = RC.accepted_ticks(RC.typed_records(topic, registry)).where(~F.col("time_imputed"))
    backfill = FR.backfill_rows(frames).where(~F.col("time_imputed"))
    assert same_rows(spark_rows(loaded.select(*TICK_COLUMNS)), spark_rows(backfill.select(*TICK_COLUMNS)))
    # Frames with a usable event time are never imputed on either path; the rest differ
    # only in the fallback clock (landing time versus append time).
    assert topic.count() == FR.publish_records(frames).count()
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    valid = FR.valid_frames(frames).count()
    assert quarantined + valid == frames.count()


def test_publish_reports_every_send(spark):
    configure(spark)
    base = data_dir("sf0.001")
    frames = read_frames(spark, f"{base}/feed_frames.parquet")
    work = new_work_dir(spark, "publish_report")
    publish_feed_job(frames, f"{work}/topic", f"{work}/q", report_path=f"{work}/report")
    report = last_outcomes(spark.read.parquet(f"{work}/report"))
    assert report.count() == FR.publish_records(frames).count()
    found = report.join(spark.read.parquet(f"{work}/topic"), ["frame_id", "partition", "offset"]).where("error IS NULL")
    assert found.count() == report.count()


def test_failed_sends_are_reported_until_they_succeed(spark, monkeypatch):
    configure(spark)
    frames = read_frames(spark, f"{data_dir('sf0.001')}/feed_frames.parquet")
    work = new_work_dir(spark, "publish_failure")
    run = lambda: publish_feed_job(frames, f"{work}/topic", f"{work}/q", report_path=f"{work}/report")
    outcomes = lambda: last_outcomes(spark.read.parquet(f"{work}/report"))

    def refuse(*args, **options):
        raise OSError("no room")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_topic_to", refuse)
        with pytest.raises(OSError):
            run()
    sends = FR.publish_records(frames).count()
    assert outcomes().where("error = 'OSError: no room' AND offset IS NULL").count() == sends
    run()
    assert outcomes().where("error IS NULL AND offset IS NOT NULL").count() == outcomes().count() == sends


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_live_path_equals_backfill(spark, folder):
    base = data_dir(folder)
    loaded = ingest.publish_then_load(spark, base)
    backfill = FR.backfill_rows(read_frames(spark, f"{base}/feed_frames.parquet"))
    assert same_rows(spark_rows(loaded), spark_rows(backfill.select(*loaded.columns)))
