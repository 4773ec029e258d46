"""Jobs that write: their results against the equivalent read-only queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.plans import analytics, ingest, serving
from blotter.session import join, new_workspace
from blotter.sources import tables


def test_file_ingest_publishes_what_publish_returns(spark, odd_dir):
    got = sorted(map(tuple, ingest.incident_file_ingest(spark, odd_dir).collect()))
    want = sorted(map(tuple, ingest.publish_incidents(spark, odd_dir).collect()))
    assert got == want


def test_file_ingest_writes_counts_and_quarantine(spark, odd_dir):
    out = new_workspace(spark, "ingest-test")
    paths = ingest.run_file_ingest(tables.incident_rows(spark, odd_dir), out)
    stats = sorted(map(tuple, spark.read.parquet(paths["stats_by_file"]).collect()))
    assert stats == sorted(map(tuple, ingest.ingest_stats_by_file(spark, odd_dir).collect()))
    summary = spark.read.parquet(paths["summary"]).first()
    assert tuple(summary) == tuple(ingest.ingest_summary(spark, odd_dir).first())
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    assert quarantined == ingest.rejected_incidents(spark, odd_dir).count()


def test_monthly_upsert_keeps_first_insert_time(spark, odd_dir, scratch):
    monthly = analytics.monthly_category_counts(spark, odd_dir)
    path = join(scratch, "monthly")
    first = dt.datetime(2025, 3, 1)
    serving.upsert_monthly_counts(spark, monthly, path, now=first)
    table = serving.upsert_monthly_counts(spark, monthly, path, now=dt.datetime(2025, 3, 2))
    rows = table.read().collect()
    assert {r["created_at"] for r in rows} == {first}
    want = sorted(map(tuple, monthly.collect()))
    got = sorted(tuple(r[c] for c in monthly.columns) for r in rows)
    assert got == want


def test_command_line_runs_a_job_with_parameters(spark, small_dir, scratch):
    from blotter.__main__ import run

    out = join(scratch, "alerts")
    rows = run(spark, "analytics.district_alerts", small_dir, out, ["days=7", "threshold=60"])
    assert rows == analytics.district_alerts(spark, small_dir).count()


def test_current_incidents_do_not_depend_on_the_order_of_files(spark, odd_dir, scratch):
    from blotter.operators import incidents, validate

    rows = validate.accepted(tables.incident_rows(spark, odd_dir)).where("seq < 4000")
    path = join(scratch, "current")
    for part in (1, 0, 1):
        table = incidents.merge_current(spark, rows.where(F.col("seq") % 2 == part), path)
    want = incidents.latest(incidents.typed(rows))
    assert sorted(map(str, table.read().select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_monthly_serving_rows_are_the_same_in_every_run(spark, odd_dir):
    first, second = (sorted(map(str, serving.monthly_counts_upsert(spark, odd_dir).collect())) for _ in range(2))
    assert first == second


def test_json_lines_count_values_by_their_text(spark, scratch):
    # Made-up lines.
    values = [
        '{"ID": 1, "Date": "x", "Arrest": "True", "Latitude": "41.5"}', '{"ID": "1", "Date": "x", "Arrest": true, "Latitude": 41.5}',
        '{"ID": "1", "Date": "x", "Arrest": "yes"}', '{"ID": "1", "Date": "x", "ComArea": [1]}', '{"ID": "", "Date": "x"}', "[]",
        '{"ID": "1", "Date": "x", "Beat": "1"}', '{"ID": "1", "Date": "x", "Domestic": "", "Longitude": null}',
    ]
    paths = ingest.run_json_ingest(spark.createDataFrame(list(enumerate(values)), "seq long, msg_value string"), scratch + "/out")
    assert {r["seq"] for r in spark.read.parquet(paths["topic"]).collect()} == {0, 1, 7}
    assert tuple(spark.read.parquet(paths["summary"]).first())[:2] == (3, 5)
