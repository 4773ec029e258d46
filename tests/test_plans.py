"""Physical plans: the shapes the jobs are designed to have."""

from __future__ import annotations

import re

from blotter.plans import analytics, ingest

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_alerts_plan(spark, small_dir, capsys):
    plan = plan_of(analytics.district_alerts(spark, small_dir), capsys)
    assert not any(p in plan for p in PYTHON_EVAL)
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "SortAggregate" not in plan
    assert "SortMergeJoin" not in plan
    # The topic scan reads only the message value.
    assert "ReadSchema: struct<msg_value:string>" in plan
    # One parse of the payload per row.
    assert len(re.findall(r"from_json\(", plan)) == 1


def test_counts_use_hash_aggregates(spark, small_dir, capsys):
    plan = plan_of(analytics.window_category_counts(spark, small_dir), capsys)
    assert "SortAggregate" not in plan
    assert "partial_min_by" in plan and "partial_count" in plan


def test_validation_needs_no_keyed_shuffle(spark, small_dir, capsys):
    plan = plan_of(ingest.validate_incidents(spark, small_dir), capsys)
    # At most a round-robin spread of a single-split file; never a keyed shuffle.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert not any(p in plan for p in PYTHON_EVAL)


def test_scan_pushes_file_filter(spark, small_dir, capsys):
    plan = plan_of(ingest.csv_part_scan(spark, small_dir), capsys)
    assert "PushedFilters" in plan and "StringStartsWith(file_name,part-)" in plan
