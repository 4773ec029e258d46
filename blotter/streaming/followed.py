"""Follows district alerts while incidents stream in.

Each incident changes the running index share of its window and district. The
totals of every window, when its alert was raised and how often the share fell
back to the threshold are kept in a table that each micro-batch updates once.
Inside a batch, running totals are built in blocks of arrival order, so a
district that sends most incidents is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import index_share
from blotter.functions.time import DAY_MICROS
from blotter.operators import counts, lateness
from blotter.operators.serving import Changelog, ServingTable
from blotter.session import join
from blotter.streaming.sinks import changelog_sink, run_until_done

STATE_SCHEMA = (
    "id string, window_start timestamp, window_end timestamp, district string, total_crimes bigint, "
    "fbi_index_crimes bigint, alert_seq bigint, withdrawals bigint"
)
GROUP = ("id", "window_start", "window_end", "district")


def advance(state: ServingTable, rows: DataFrame, batch_id: int, days: int, threshold: float,
            block_rows: int = lateness.BLOCK_ROWS) -> None:
    """Add one batch of enriched incidents; a batch that was added before changes nothing.

    The table's position is the largest event time so far, in microseconds;
    incidents late by it or by earlier ones of the batch are left out.
    """
    commit = state.latest_commit()
    if commit is not None and commit["batch_id"] >= batch_id:
        return
    before = commit["position"] if commit else None
    newest = rows.agg(F.max(F.unix_micros("event_time"))).first()[0]
    if newest is None:
        return
    blocked = lateness.with_blocks(rows, block_rows=block_rows)
    kept = lateness.late_flags(blocked, days, since=before).where(~F.col("is_late")).select(
        F.concat_ws("_", "district", F.unix_micros("window_end")).alias("id"),
        (F.col("window_end") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("window_start"), "window_end", "district",
        "seq", "block", F.col("is_index").cast("bigint").alias("index"),
    )
    held = state.read().select("id", *[F.col(c).alias(f"held_{c}") for c in ("total_crimes", "fbi_index_crimes", "alert_seq", "withdrawals")])
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = kept.groupBy("id", "block").agg(F.count("*").alias("n"), F.sum("index").alias("i")).join(held, "id", "left").select(
        "id", "block",
        *[(F.coalesce(F.sum(c).over(earlier), F.lit(0)) + F.coalesce(h, F.lit(0))).alias(f"{c}_before")
          for c, h in (("n", "held_total_crimes"), ("i", "held_fbi_index_crimes"))],
    )
    so_far = Window.partitionBy("id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    running = kept.join(blocks, ["id", "block"]).select(
        *GROUP, "seq", "index",
        (F.col("n_before") + F.count("*").over(so_far)).alias("total"),
        (F.col("i_before") + F.sum("index").over(so_far)).alias("hits"),
    )
    above = index_share("hits", "total") > threshold
    was_above = index_share(F.col("hits") - F.col("index"), F.col("total") - 1) > threshold
    changes = running.groupBy(*GROUP).agg(
        F.max("total").alias("total_crimes"), F.max("hits").alias("fbi_index_crimes"),
        F.min(F.when(above, F.col("seq"))).alias("first"), F.count_if(was_above & ~above).alias("fell"),
    ).join(held, "id", "left").select(
        *GROUP, "total_crimes", "fbi_index_crimes", F.coalesce("held_alert_seq", "first").alias("alert_seq"),
        (F.col("fell") + F.coalesce("held_withdrawals", F.lit(0))).alias("withdrawals"),
    )
    state.upsert(changes, batch_id=batch_id, position=max(newest, before if before is not None else newest))


def followed_alerts(state: ServingTable, threshold: float) -> DataFrame:
    """Every alert so far. ``confirmed`` tells whether the share of a closed
    window stayed above the threshold; it is null for open windows."""
    share = index_share("fbi_index_crimes", "total_crimes")
    newest = F.lit(state.position()).cast("bigint")
    closed = F.unix_micros("window_end") <= newest - F.lit(lateness.GRACE_DAYS * DAY_MICROS)
    return state.read().where(F.col("alert_seq").isNotNull()).select(
        "window_start", "window_end", "district", "alert_seq", "withdrawals", "fbi_index_crimes", "total_crimes",
        share.alias("fbi_percentage"), F.when(closed, share > threshold).alias("confirmed"),
    )


def follow_alerts(
    enriched: DataFrame, workspace: str, days: int = counts.ALERT_DAYS, threshold: float = counts.ALERT_THRESHOLD,
) -> DataFrame:
    """Process what has arrived and return the alerts followed so far.

    Batches must come in the order of ``seq``; where they are cut makes no
    difference to the result.
    """
    spark = enriched.sparkSession
    state = ServingTable(spark, join(workspace, "followed_alerts"), key="id", first_seen=None, schema=STATE_SCHEMA)
    run_until_done(
        enriched.select("seq", "event_time", "district", "is_index"),
        checkpoint=join(workspace, "_checkpoints", "followed_alerts"),
        output_mode="append",
        sink=changelog_sink(
            Changelog(spark, join(workspace, "followed_incidents")),
            lambda rows, batch_id: advance(state, rows, batch_id, days, threshold),
        ),
    )
    return followed_alerts(state, threshold)
