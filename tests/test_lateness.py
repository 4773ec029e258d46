"""Stream time over blocks of arrival order, against a plain running maximum."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.operators import lateness
from blotter.operators.serving import ServingTable
from blotter.sources.topics import KAFKA_SEQ_STEP
from blotter.streaming import followed

START = datetime(2020, 1, 1)


def _rows(n=400, seed=1):
    """Event times that mostly rise; numbers as a topic of three partitions gives them, with a long gap."""
    draw = random.Random(seed)
    seqs = [(i // 3 + (10**9 if i > n // 2 else 0)) * KAFKA_SEQ_STEP + i % 3 for i in range(n)]
    return [(s, START + timedelta(hours=3 * i - draw.choice([0, 0, 0, 5, 300])), "1" if i % 4 else "2", draw.random() < 0.6) for i, s in enumerate(seqs)]


def _table(spark, rows):
    mixed = random.Random(2).sample(rows, len(rows))
    return spark.createDataFrame(mixed, "seq long, event_time timestamp, district string, is_index boolean").repartition(5)


@pytest.mark.parametrize("block_rows", [20, 1000])
def test_blocks_stay_small_across_gaps_and_give_the_running_maximum(spark, block_rows):
    rows = _rows()
    blocked = lateness.with_blocks(_table(spark, rows), block_rows=block_rows)
    sizes = [r["count"] for r in blocked.groupBy("block").count().collect()]
    assert max(sizes) <= 2 * block_rows and len(sizes) <= max(1, 2 * len(rows) // block_rows)
    timed = lateness.with_stream_time(blocked)
    assert timed.columns == [*blocked.columns, "stream_time"]
    found, newest = {r["seq"]: r["stream_time"] for r in timed.collect()}, None
    for seq, time, *_ in rows:
        assert found[seq] == newest
        newest = time if newest is None else max(newest, time)


def test_empty_table_has_no_stream_time(spark):
    assert lateness.with_stream_time(_table(spark, _rows()).limit(0)).count() == 0


def test_followed_alerts_do_not_depend_on_blocks(spark, scratch):
    table, found = _table(spark, _rows()), []
    for block_rows in (30, 1000):
        state = ServingTable(spark, f"{scratch}/{block_rows}", key="id", first_seen=None, schema=followed.STATE_SCHEMA)
        followed.advance(state, table, 0, 7, 50.0, block_rows=block_rows)
        found.append(sorted(map(tuple, state.read().select("id", "total_crimes", "fbi_index_crimes", "withdrawals", F.col("alert_seq")).collect()), key=str))
    assert found[0] == found[1] and any(r[4] is not None for r in found[0])
