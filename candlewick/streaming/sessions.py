"""Streaming aggregations of session events.

Events must be deduplicated however late they arrive, so each job records the events it has seen and
adds only new ones to its totals. Adding is not idempotent, so every table write is tagged with its
increment ID, and after a restart, tables that have already committed that increment are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import hour_start
from candlewick.operators.columns import union_as
from candlewick.plans import tables
from candlewick.schemas import SESSION_SUMMARY
from candlewick.sessions.summary import (
    OWNER_SORT_KEY,
    deduplicate_events,
    resolve_session_owners,
    session_spans,
)
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Table, Warehouse
from candlewick.streaming.increments import process_available_batches

# After this many increments, the sessions table is compacted to one row per session.
INCREMENTS_PER_COMPACTION = 30


def create_summary_view(warehouse: Warehouse) -> None:
    """Create the live summary view of streamed sessions with both a channel row and an event."""
    warehouse.table(tables.LIVE_SESSIONS).create_if_absent()
    columns = ", ".join(SESSION_SUMMARY.names)
    sessions_sql = _merged_sessions_sql(warehouse)
    query = f"SELECT {columns} FROM ({sessions_sql}) WHERE claimed AND event_count > 0"
    warehouse.create_view(tables.LIVE_SUMMARY_VIEW, query)


def stream_summary(
    warehouse: Warehouse, channels: DataFrame, events: DataFrame
) -> None:
    """Incrementally update the session summary from the channel and event streams.

    Each increment only appends partial session aggregates, which the summary view merges with
    earlier rows. Either stream may therefore arrive first, and no stored session has to be read.
    """
    create_summary_view(warehouse)
    sessions, seen_events = map(
        warehouse.table, (tables.LIVE_SESSIONS, tables.SUMMARY_EVENTS)
    )

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        if sessions.increment() != increment:
            spans = session_spans(
                _record_new_events(
                    seen_events, batch_df.where("claimed IS NULL"), increment
                )
            )
            owners = resolve_session_owners(batch_df.where("claimed")).withColumn(
                "claimed", F.lit(True)
            )
            updates = union_as(warehouse.spark, [spans, owners], sessions.spec.schema)
            sessions.append(updates, increment)
        if sessions.n_folders() > INCREMENTS_PER_COMPACTION:
            compacted = warehouse.spark.sql(_merged_sessions_sql(warehouse))
            sessions.rewrite(lambda _: compacted, increment=increment)

    combined = channels.withColumn("claimed", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    process_available_batches(warehouse, "session_summary", combined, process_batch)


def stream_hourly_traffic(
    warehouse: Warehouse, channels: DataFrame, events: DataFrame
) -> None:
    """Incrementally update hourly event and session counts per channel. ``channels`` is static."""
    traffic = warehouse.table(tables.HOURLY_TRAFFIC).create_if_absent()
    seen_events, seen_hours = map(
        warehouse.table, (tables.TRAFFIC_EVENTS, tables.TRAFFIC_HOURS)
    )
    owners = materialize(resolve_session_owners(channels).drop("userid"))

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        if traffic.increment() != increment:
            new_events = _record_new_events(
                seen_events, batch_df.where("ts IS NOT NULL"), increment
            )
            by_hour = new_events.groupBy(
                "sessionid", hour_start(F.col("ts")).alias("ts")
            )
            session_hours = materialize(by_hour.agg(F.count("*").alias("n_events")))
            new_hours = _record_new_events(
                seen_hours, session_hours, increment, are_distinct=True
            )
            session_counts = _compute_hourly_counts(session_hours, new_hours)
            channel_counts = materialize(
                _sum_counts(session_counts.join(owners, "sessionid"))
            )
            partitions = traffic.partitions_of(channel_counts)
            traffic.rewrite(
                lambda existing: _sum_counts(existing.unionByName(channel_counts)),
                partitions,
                increment,
            )

    process_available_batches(warehouse, "hourly_traffic", events, process_batch)


def _record_new_events(
    seen_table: Table, events: DataFrame, increment: str, are_distinct: bool = False
) -> DataFrame:
    """Append the distinct events not seen in earlier increments and return the stored rows.

    Set ``are_distinct`` if ``events`` is already deduplicated, to avoid a shuffle.
    """
    partitions = seen_table.partitions_of(events) if seen_table.exists() else None
    if seen_table.increment() != increment:
        events = events.select("sessionid", "ts")
        incoming = events if are_distinct else deduplicate_events(events).rows()
        existing = (
            seen_table.read(partitions)
            .select("sessionid", "ts")
            .toDF("known_id", "known_ts")
        )
        join_condition = F.expr("sessionid = known_id AND ts <=> known_ts")
        # Both sides are distinct. Semi-join first to avoid shuffling the table for a small increment.
        new_events = incoming.join(
            existing.join(incoming, join_condition, "left_semi"),
            join_condition,
            "left_anti",
        )
        seen_table.append(
            new_events.withColumn("increment", F.lit(increment)), increment
        )
    return (
        seen_table.read(partitions)
        .where(F.col("increment") == increment)
        .drop("increment")
    )


def _merged_sessions_sql(warehouse: Warehouse) -> str:
    """Return SQL that merges the partial aggregates of all increments into one row per session."""
    return f"""
        SELECT *, owner.userid, owner.channel, owner IS NOT NULL AS claimed
        FROM (
            SELECT sessionid, min(if(claimed, {OWNER_SORT_KEY}, NULL)) AS owner,
                min(session_start) AS session_start, max(session_end) AS session_end,
                sum(event_count) AS event_count
            FROM {warehouse.qualified(tables.LIVE_SESSIONS.name)} GROUP BY sessionid)"""


def _compute_hourly_counts(hours: DataFrame, new_hours: DataFrame) -> DataFrame:
    """Count new events per session and hour, counting a session only if it is new in that hour."""
    return (
        hours.withColumn("n_sessions", F.lit(0))
        .unionByName(
            new_hours.withColumns({"n_events": F.lit(0), "n_sessions": F.lit(1)})
        )
        .groupBy("sessionid", F.col("ts").alias("hour_start"))
        .agg(
            F.sum("n_events").alias("n_events"), F.sum("n_sessions").alias("n_sessions")
        )
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "channel").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_sessions").alias("n_sessions")
    )
