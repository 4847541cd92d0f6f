"""Create and update SCD Type 2 versions. A newer ``ingested_at`` alone triggers a new version."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.columns import union_all
from candlewick.operators.merge import greatest_per_key
from candlewick.operators.ordered import ROW_NO, earlier_rows, with_row_numbers
from candlewick.operators.quality import has_null
from candlewick.operators.skew import lookup_join, split_hot_groups
from candlewick.prices.bars import current_bars
from candlewick.schemas import BAR, BAR_KEY, MEASURES, TIMESTAMP, VERSION

IS_OPEN = "valid_to IS NULL"
IS_CLOSED = "valid_to IS NOT NULL"

OPEN_PARTITION = "open"
CLOSING_MONTH = (
    f"coalesce(string(year(valid_to) * 100 + month(valid_to)), '{OPEN_PARTITION}')"
)


def partition_filter_since(since: datetime) -> Callable[[str], bool]:
    """Build a ``CLOSING_MONTH`` filter for versions that may be valid at or after ``since``."""
    return (
        lambda month: month == OPEN_PARTITION
        or int(month) >= since.year * 100 + since.month
    )


def version_id(generation: int) -> Column:
    """Generate a deterministic version ID that is stable across task retries.

    ``generation`` must differ between snapshots that add versions. Otherwise, a bar reopened with
    an old ingestion time would reuse the ID of its closed version.
    """
    id_columns = [F.col(name).cast("string") for name in (*BAR_KEY, "ingested_at")]
    return F.md5(F.concat_ws("|", *id_columns, F.lit(str(generation))))


def snapshot_changes(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Preview a snapshot: one ``update`` per version it closes and one ``insert`` per new one."""
    changes = _detect_changes(history.where(IS_OPEN), raw).where(
        "change_type IS NOT NULL"
    )
    return changes.select("change_type", *BAR.names, "valid_from", "valid_to")


def take_snapshot(
    history: DataFrame, raw: DataFrame, generation: int, all_open: bool = False
) -> DataFrame:
    """Return ``history`` with superseded versions closed and the current raw bars added.

    Keys missing from ``raw`` stay open. For ``generation``, see :func:`version_id`.
    Set ``all_open`` when ``history`` contains only open versions to skip the scan for closed ones.
    """
    scd_id = F.coalesce(
        F.when(F.col("change_type") == "insert", version_id(generation)), "scd_id"
    )
    merged = _detect_changes(history.where(IS_OPEN), raw).withColumn("scd_id", scd_id)
    if all_open:
        return merged.select(VERSION.names)
    # Closed versions span many monthly partitions and are slowest to write, so schedule them first.
    return (
        history.where(IS_CLOSED)
        .select(VERSION.names)
        .union(merged.select(VERSION.names))
    )


def apply_edits(
    history: DataFrame, edits: DataFrame, full_history: DataFrame | None = None
) -> DataFrame:
    """Apply manual edits to ``history``, matching versions on ``scd_id``.

    An ``update`` or ``delete`` closes an open version at the earliest ``valid_to`` given; rows are
    never removed. An ``insert`` applies only if its ID is new. If ``history`` is a subset of the
    table, pass ``full_history`` to check IDs against the whole table.
    """
    join_keys = ["scd_id"]
    end_times = (
        edits.where(F.col("change_type").isin("update", "delete"))
        .groupBy(join_keys)
        .agg(F.min("valid_to").alias("valid_to"))
    )
    inserts = edits.where("change_type = 'insert'").select(VERSION.names)
    existing_ids = (
        (history if full_history is None else full_history).select(join_keys).distinct()
    )
    conflicts = existing_ids.join(
        inserts.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return union_all(
        [
            history.where(IS_CLOSED),
            lookup_join(
                history.where(IS_OPEN).drop("valid_to"), end_times, join_keys, "left"
            ),
            lookup_join(inserts, conflicts, join_keys, "left_anti"),
        ]
    )


def replay_batches(batches: DataFrame) -> DataFrame:
    """Rebuild the versions that loading and snapshotting each run in order would produce.

    A run's last row for a key opens a version only if it was ingested later than those of all
    earlier runs. Deduplicating to one row per key and run date first bounds the window size.
    """
    run_window = Window.partitionBy(*BAR_KEY).orderBy("run_date")
    return (
        greatest_per_key(_as_versions(batches), [*BAR_KEY, "run_date"], ["row_id"])
        .withColumn("current_from", F.max("valid_from").over(earlier_rows(run_window)))
        .where("current_from IS NULL OR valid_from > current_from")
        .withColumn("valid_to", F.lead("valid_from").over(run_window))
        .select(*BAR_KEY, "measures.*", "valid_from", "valid_to")
    )


def backfill_versions(timeline: DataFrame, batches: DataFrame) -> DataFrame:
    """Backfill ``timeline`` with one version per key and ingestion time in ``batches``.

    Versions keep their ``row_id`` and the highest breaks ties on ingestion time, making the
    backfill idempotent and order-independent. Only keys present in ``batches`` are recomputed.
    """
    incoming = _as_versions(batches).drop("run_date")
    affected_keys = incoming.select(*BAR_KEY).distinct()
    existing = split_hot_groups(timeline, BAR_KEY)
    matched = (
        existing.lookup(affected_keys, "left_semi")
        .rows()
        .withColumn("measures", F.struct(*MEASURES))
    )
    candidates = incoming.union(matched.select(incoming.columns))

    all_keys = incoming.select(*BAR_KEY).union(timeline.select(*BAR_KEY))
    newest_first = [F.desc("valid_from"), F.desc("row_id")]
    recomputed = (
        with_row_numbers(
            split_hot_groups(candidates, BAR_KEY, like=all_keys), newest_first
        )
        .min_before(F.col("valid_from"), "valid_to")
        .where("valid_to IS DISTINCT FROM valid_from")
        .rows()
        .select(*BAR_KEY, "measures.*", "valid_from", "valid_to", "row_id")
    )
    return existing.lookup(affected_keys, "left_anti").rows().unionByName(recomputed)


def _as_versions(batches: DataFrame) -> DataFrame:
    """Select batch rows with a non-null key and ingestion time, packing measures into a struct."""
    return batches.where(~has_null([*BAR_KEY, "ingested_at"])).select(
        *BAR_KEY,
        "run_date",
        "row_id",
        F.col("ingested_at").alias("valid_from"),
        F.struct(*MEASURES).alias("measures"),
    )


def _detect_changes(open_versions: DataFrame, raw: DataFrame) -> DataFrame:
    """Return existing versions (closed if superseded) and new ones, tagged with ``change_type``.

    A single join produces both. If a key has several open versions, the oldest is superseded first,
    so that row emits the new version.
    """
    value_columns = [name for name in VERSION.names if name not in BAR_KEY]
    target = open_versions.select(*BAR_KEY, F.struct(*value_columns).alias("old"))
    oldest_first = with_row_numbers(
        split_hot_groups(target, BAR_KEY), [F.asc_nulls_last("old.valid_from")]
    )
    source = current_bars(raw).select(
        *BAR_KEY, F.struct(*MEASURES, "ingested_at").alias("bar")
    )

    old, bar = F.col("old"), F.col("bar")
    is_superseded = old.valid_from < bar.ingested_at
    existing_version = old.withField("valid_to", F.when(is_superseded, bar.ingested_at))
    new_version = (
        F.when(old.isNull() | (is_superseded & (F.col(ROW_NO) == 1)), bar)
        .withField("updated_at", bar.ingested_at)
        .withField("valid_from", bar.ingested_at)
        .withField("valid_to", F.lit(None).cast(TIMESTAMP))
        .withField("scd_id", F.lit(None).cast("string"))
    )
    tagged_versions = F.array(
        existing_version.withField("change_type", F.when(is_superseded, "update")),
        new_version.withField("change_type", F.lit("insert")),
    )
    joined = oldest_first.groups().lookup(source, "full").rows()
    versions = joined.select(*BAR_KEY, F.explode(tagged_versions).alias("version"))
    return versions.where("version IS NOT NULL").select(*BAR_KEY, "version.*")
