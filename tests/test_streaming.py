import os

import pytest
from pyspark.sql import functions as F

from churnwise.sources.tables import read_table
from churnwise.streaming import alerts, escalations, ingest, live
from churnwise.streaming.source import upserted
from comparing import assert_same, data_dir, duck

CASES = [
    (ingest.score_log_ingest, ingest.SCORE_LOG_INGEST_SQL),
    (live.live_score_table, live.LIVE_SCORE_TABLE_SQL),
    (live.live_tier_counts, live.LIVE_TIER_COUNTS_SQL),
    (live.hourly_score_volume, live.HOURLY_SCORE_VOLUME_SQL),
    (alerts.high_risk_alert_stream, alerts.HIGH_RISK_ALERT_STREAM_SQL),
    (escalations.overdue_escalations, escalations.OVERDUE_ESCALATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, tmp_path, scale, job, sql):
    folder = data_dir(scale)
    got = job(spark, folder, out_dir=str(tmp_path / "out"))
    assert_same(got, duck(folder), sql)


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The sf0.01 tables with the score log cut into arrival-ordered files, shuffled across files."""
    base = tmp_path_factory.mktemp("split")
    src = data_dir("sf0.01")
    for name in ("model_runs", "churn_training", "churn_scoring"):
        os.symlink(os.path.join(src, f"{name}.parquet"), base / f"{name}.parquet")
    events = read_table(spark, src, "score_events")
    parts = events.withColumn("__part", (F.abs(F.xxhash64("event_id", "ingested_at")) % 6))
    log = base / "score_events.parquet"
    for i in range(6):
        parts.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(str(log / f"part={i}"))
    return str(base), src


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_restart_gives_same_result(spark, tmp_path, split_log, job, sql):
    folder, src = split_log
    out = str(tmp_path / "out")
    first = job(spark, folder, out_dir=out, max_files_per_trigger=2)
    again = job(spark, folder, out_dir=out, max_files_per_trigger=2)
    assert_same(again, duck(src), sql)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_alerts_are_delivered_once_as_files_arrive(spark, tmp_path, split_log):
    """Files added between runs bring new alerts and corrections, and none that was delivered before."""
    folder, src = split_log
    live_folder, out = tmp_path / "tables", str(tmp_path / "out")
    log = live_folder / "score_events.parquet"
    log.mkdir(parents=True)
    for step in range(3):
        for part in (2 * step, 2 * step + 1):
            os.symlink(os.path.join(folder, "score_events.parquet", f"part={part}"), log / f"part={part}")
        final = alerts.high_risk_alert_stream(spark, str(live_folder), out_dir=out, max_files_per_trigger=1)
    delivered = spark.read.parquet(os.path.join(out, "alerts"))
    assert delivered.count() == delivered.select("customer_id", "event_id").distinct().count()
    assert delivered.filter("first_alert").count() == final.count()
    assert_same(final, duck(src), alerts.HIGH_RISK_ALERT_STREAM_SQL)


def test_live_scores_are_merged_into_a_stored_table_as_files_arrive(spark, tmp_path, split_log):
    """Each run merges only its own batches, and the stored table alone gives the whole result."""
    folder, src = split_log
    live_folder, out = tmp_path / "tables", tmp_path / "out"
    log = live_folder / "score_events.parquet"
    log.mkdir(parents=True)
    for step in range(3):
        for part in (2 * step, 2 * step + 1):
            os.symlink(os.path.join(folder, "score_events.parquet", f"part={part}"), log / f"part={part}")
        final = live.live_score_table(spark, str(live_folder), out_dir=str(out), max_files_per_trigger=1)
    assert len(list((out / "current").iterdir())) == 3
    assert all("/current/through=" in file for file in final.inputFiles())
    assert_same(final, duck(src), live.LIVE_SCORE_TABLE_SQL)
    # Without the merged batches the stored table is still there.
    kept = upserted(spark, str(out / "no-batches"), str(out / "current"), live.LATEST_SCHEMA, ["customer_id", "model_version"])
    assert_same(kept, duck(src), live.LIVE_SCORE_TABLE_SQL)


def test_escalations_are_delivered_once_as_files_arrive(spark, tmp_path, split_log):
    """What was delivered and not withdrawn is the final result, however late the scores come."""
    folder, src = split_log
    live_folder, out = tmp_path / "tables", str(tmp_path / "out")
    log = live_folder / "score_events.parquet"
    log.mkdir(parents=True)
    os.symlink(os.path.join(src, "churn_scoring.parquet"), live_folder / "churn_scoring.parquet")
    for parts in (range(3), range(3, 6), ()):
        for part in parts:
            os.symlink(os.path.join(folder, "score_events.parquet", f"part={part}"), log / f"part={part}")
        final = escalations.overdue_escalations(spark, str(live_folder), out_dir=out, max_files_per_trigger=2)
    assert_same(final, duck(src), escalations.OVERDUE_ESCALATIONS_SQL)
    told = {}
    for r in spark.read.parquet(os.path.join(out, "escalations")).orderBy("batch_id").collect():
        assert told.get(r.event_id, True) != r.withdrawn  # never delivered or withdrawn twice in a row
        told[r.event_id] = r.withdrawn
    assert {e for e, withdrawn in told.items() if not withdrawn} == {r.event_id for r in final.collect()}


def test_a_spell_must_last_seven_full_days(spark):
    """Made-up scores: (customer, hour, event, high)."""
    rows = [(1, 0, 1, True), (1, 80, 2, True), (1, 168, 3, False), (1, 200, 4, True),  # a full week, then a short spell
            (2, 0, 5, True), (2, 167, 6, False), (2, 167, 7, True),                    # an hour short
            (3, 40, 8, False), (3, 40, 9, True), (4, 0, 10, True), (5, 208, 11, False)]
    scores = spark.createDataFrame(rows + rows[:3], "customer_id long, hour int, event_id long, high boolean").withColumn(
        "scored_at", F.timestamp_seconds(F.col("hour") * 3600)).drop("hour")
    complaints = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "customer_id long, unresolved_complaint_count long")
    found = escalations.overdue_spells(scores, complaints).collect()
    assert sorted((r.customer_id, r.event_id, r.high_until is None) for r in found) == [(1, 1, False), (3, 9, True)]
