"""Streaming jobs on small file streams the tests build.

Each message file is one micro-batch (one file per trigger); files get rising
modification times, which is the order a file-stream source reads them in.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from blotter.operators import codes, envelope, serving
from blotter.operators.serving import Changelog
from blotter.session import join
from blotter.sources import topics
from blotter.streaming import jobs, queries, sinks

CODE_SCHEMA = "line_no bigint, iucr string, primary_description string, secondary_description string, index_code string"
MSG_SCHEMA = "seq bigint, msg_key string, msg_value string, broker_time timestamp"

# One district, made-up incidents: (seq, event time, index offence?).
LATE_ROWS = [
    (0, "2023-01-13T10:00:00.000Z", True),
    (1, "2023-01-19T12:00:00.000Z", False),
    (2, "2023-01-12T01:00:00.000Z", False),
    (3, "2023-01-20T00:00:00.000Z", False),
    (4, "2023-01-14T00:00:00.000Z", True),
    (5, "2023-01-15T00:00:00.000Z", True),
]


def _dimension(spark):
    rows = [(2, "0110", "HOMICIDE", "a", "I"), (3, "0141", "HOMICIDE", "b", "N")]
    return codes.code_dimension(spark.createDataFrame(rows, CODE_SCHEMA))


def _message(seq, date, index):
    value = {"ID": str(seq), "Date": date, "IUCR": "0110" if index else "0141", "Arrest": False,
             "Domestic": False, "District": "7", "ComArea": "1", "Latitude": None, "Longitude": None}
    return (seq, "7", json.dumps(value), dt.datetime(2025, 3, 1))


def _write_files(spark, folder, groups):
    """Write each group of messages as one Parquet file, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, group in enumerate(groups):
        tmp = join(folder + "-tmp", str(i))
        spark.createDataFrame([_message(*r) for r in group], MSG_SCHEMA).coalesce(1).write.parquet(tmp)
        part = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        target = os.path.join(folder, f"chunk-{i:05d}.parquet")
        with open(os.path.join(tmp, part), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _share_of_first_week(out):
    row = out.result().where(F.col("window_start") == F.lit(dt.datetime(2023, 1, 12))).first()
    return row["total_crimes"], row["fbi_index_crimes"]


def test_late_rows_one_file_per_batch(spark, scratch):
    src = join(scratch, "topic")
    _write_files(spark, src, [[r] for r in LATE_ROWS])
    stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True, max_files_per_trigger=1)
    enriched = queries.enriched_stream(stream, _dimension(spark))
    out = jobs.district_share_stream(enriched, scratch)
    # seq 2 (a week old, window still open) counts; seq 4 counts because the
    # late filter uses the previous batch's watermark; seq 5 is dropped.
    assert _share_of_first_week(out) == (3, 2)


def test_late_rows_all_in_one_batch(spark, scratch):
    src = join(scratch, "topic")
    _write_files(spark, src, [LATE_ROWS])
    stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True)
    out = jobs.district_share_stream(queries.enriched_stream(stream, _dimension(spark)), scratch)
    assert _share_of_first_week(out) == (4, 3)


def test_state_has_no_more_partitions_than_tasks_run_at_once(spark, scratch):
    setting = "spark.sql.shuffle.partitions"
    before, at_once = spark.conf.get(setting), max(sinks.MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    src = join(scratch, "topic")
    _write_files(spark, src, [LATE_ROWS])
    spark.conf.set(setting, 4 * at_once)
    try:
        stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True)
        jobs.district_share_stream(queries.enriched_stream(stream, _dimension(spark)), scratch)
        assert spark.conf.get(setting) == str(4 * at_once)
    finally:
        spark.conf.set(setting, before)
    state = os.listdir(join(scratch, "_checkpoints", "district_share", "state", "0"))
    assert len([n for n in state if n.isdigit()]) == at_once


def test_final_mode_emits_closed_windows_once(spark, scratch):
    src = join(scratch, "topic")
    _write_files(spark, src, [[r] for r in LATE_ROWS])
    stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True, max_files_per_trigger=1)
    out = jobs.district_alert_stream(
        queries.enriched_stream(stream, _dimension(spark)), scratch, queries.FINAL, 7, 0.0
    )
    rows = out.result().collect()
    # The week of 2023-01-19 is still open (largest event time 2023-01-20).
    assert [(r["window_start"], r["total_crimes"], r["fbi_index_crimes"]) for r in rows] == [
        ("2023-01-12T00:00:00Z", 3, 2)
    ]
    topic = jobs.read_topic_log(spark, join(scratch, "district_alerts_topic")).collect()
    assert len(topic) == 1 and topic[0]["msg_key"] == "7"


def test_resume_from_checkpoint_counts_each_row_once(spark, scratch):
    src = join(scratch, "topic")
    first, second = LATE_ROWS[:3], LATE_ROWS[3:]
    _write_files(spark, src, [[r] for r in first])
    dim = _dimension(spark)

    def run():
        stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True, max_files_per_trigger=1)
        return jobs.category_count_stream(queries.enriched_stream(stream, dim), scratch, queries.EARLY, days=7)

    run()
    # The rest of the topic arrives while the job is stopped.
    later = join(scratch, "later")
    _write_files(spark, later, [[r] for r in second])
    for i, name in enumerate(sorted(n for n in os.listdir(later) if n.endswith(".parquet"))):
        target = os.path.join(src, f"later-{name}")
        with open(os.path.join(later, name), "rb") as a, open(target, "wb") as b:
            b.write(a.read())
        os.utime(target, (2_000_000 + i, 2_000_000 + i))
    out = run()
    rows = out.result().where(F.col("window_start") == F.lit(dt.datetime(2023, 1, 12))).collect()
    assert sum(r["total_crimes"] for r in rows) == 3
    # Running again with nothing new changes nothing.
    again = run().result().where(F.col("window_start") == F.lit(dt.datetime(2023, 1, 12))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_monthly_final_closes_one_day_after_month_end(spark, scratch):
    rows = [(0, "2023-01-05T00:00:00.000Z", True), (1, "2023-01-30T00:00:00.000Z", False),
            (2, "2023-02-01T12:00:00.000Z", True), (3, "2023-02-02T00:00:00.000Z", False)]
    src = join(scratch, "topic")
    _write_files(spark, src, [[r] for r in rows])
    stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True, max_files_per_trigger=1)
    out = jobs.monthly_count_stream(queries.enriched_stream(stream, _dimension(spark)), scratch, queries.FINAL)
    got = {(r["year_month"], r["primary_description"]): r["total_crimes"] for r in out.result().collect()}
    # January closes once the stream passes 2023-02-02; February stays open.
    assert got == {("2023-01", "HOMICIDE"): 2}


def test_stream_decode_is_exactly_once(spark, scratch):
    src = join(scratch, "topic")
    _write_files(spark, src, [[r] for r in LATE_ROWS[:2]])

    def run():
        stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True, max_files_per_trigger=1)
        return jobs.decode_stream(stream, scratch)

    incidents, rejects = run()
    assert incidents.count() == 2 and rejects.count() == 0
    incidents, _ = run()
    assert incidents.count() == 2


def test_csv_folder_stream_ingest_counts_each_file_once(spark, scratch):
    from blotter.sources.csv_export import read_export_folder
    from tests.fixtures import write_export_folder

    folder = write_export_folder(join(scratch, "export"))
    # A second incident file, made up for the test: one good row, one bad.
    with open(os.path.join(folder, "part-00001.csv"), "w") as f:
        f.write("ID,Date,IUCR,Arrest,Domestic,District,ComArea,Latitude,Longitude\n"
                "21,2023-02-01T10:00:00.000Z,0110,true,false,3,1,41.9,-87.6\n"
                "22,2023-02-01T11:00:00.000Z,0110,maybe,false,3,1,41.9,-87.6\n")
    os.utime(os.path.join(folder, "part-00001.csv"), (3_000_000, 3_000_000))
    work = join(scratch, "work")

    def run():
        rows = read_export_folder(spark, folder, stream=True, max_files_per_trigger=1)
        return jobs.file_ingest_stream(rows, work)

    stats = sorted(map(tuple, run().collect()))
    assert stats == [("part-00000.csv", 11, 5), ("part-00001.csv", 1, 1)]
    assert sorted(map(tuple, run().collect())) == stats
    ingested = jobs.ingested_rows(spark, work)
    sent = ingested.where("status = 'accepted'")
    assert sent.count() == 12 and ingested.where("msg_value is not null").count() == 12 and ingested.count() == 18
    assert json.loads(sent.where("id = '21'").first()["msg_value"])["District"] == "3"


def _alerts(spark, week, count):
    rows = [(dt.datetime(2023, 1, week), dt.datetime(2023, 1, week + 7), str(d), week, 10, 10.0 * week) for d in range(400)]
    schema = "window_start timestamp, window_end timestamp, district string, fbi_index_crimes bigint, total_crimes bigint, fbi_percentage double"
    return spark.createDataFrame(rows, schema).repartition(count)


def test_no_update_is_lost_in_batches_of_many_partitions(spark, scratch):
    topic = Changelog(spark, join(scratch, "topic"))
    publish = jobs._topic_writer(topic, envelope.wrap_alerts)
    for batch, rows in enumerate([_alerts(spark, 1, 200), _alerts(spark, 2, 200).union(_alerts(spark, 1, 3))]):
        publish(rows, batch)
        messages = spark.read.parquet(topic.data_path(topic.commit(batch))).drop("_batch")
        table = serving.apply_alert_topic(spark, messages, join(scratch, "table"), join(scratch, "bad"), batch_id=batch)
    assert {r["fbi_index_crimes"] for r in table.read().collect()} == {2}
    assert table.read().count() == 400


def test_service_advances_both_outputs_until_stopped(spark, scratch):
    src = join(scratch, "topic")
    _write_files(spark, src, [LATE_ROWS[:1]])
    stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True)
    outputs = jobs.incident_app(stream, _dimension(spark), join(scratch, "work"), queries.EARLY, every="1 second")

    def wait_for(total):
        until = time.monotonic() + 60
        while any((out.changes().agg(F.max("total_crimes")).first()[0] or 0) < total for out in outputs):
            assert time.monotonic() < until and all(out.query.isActive for out in outputs)
            time.sleep(0.5)

    try:
        wait_for(1)
        spark.createDataFrame([_message(9, "2023-01-13T11:00:00.000Z", True)], MSG_SCHEMA).write.mode("append").parquet(src)
        wait_for(2)
    finally:
        outputs.stop()
    outputs.wait()
    assert not any(out.query.isActive or out.query.exception() for out in outputs)


def test_service_stops_whole_when_one_output_fails(spark, scratch):
    src, work = join(scratch, "topic"), join(scratch, "work")
    _write_files(spark, src, [LATE_ROWS[:1]])
    stream = topics.read_topic(spark, folder=src, schema=MSG_SCHEMA, stream=True)

    def fail(alerts, batch_id):
        raise RuntimeError("made up for the test")

    app = jobs.incident_app(stream, _dimension(spark), work, queries.EARLY, every="1 second", on_alerts=fail)
    with pytest.raises(StreamingQueryException):
        app.wait()
    assert app.alerts.query.exception() and not app.counts.query.exception()
    assert not any(query.isActive for query in (app.decoding, app.counts.query, app.alerts.query))
    with pytest.raises(StreamingQueryException):
        jobs.incident_app(stream, _dimension(spark), work, queries.EARLY, on_alerts=fail)
    seen = []
    counted, alerts = jobs.incident_app(stream, _dimension(spark), work, queries.EARLY, on_alerts=lambda rows, n: seen.append(rows.count()))
    assert sum(seen) == 1 and alerts.changes().count() == 1 and counted.changes().count() == 1
    assert spark.read.parquet(join(work, "decoded")).count() == 1
