"""History audits: point-in-time queries, price revisions and integrity checks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import timestamp_literal
from candlewick.history.versions import IS_OPEN
from candlewick.operators.columns import union_with_label
from candlewick.operators.merge import greatest_per_key
from candlewick.operators.ordered import with_row_numbers
from candlewick.operators.quality import has_null
from candlewick.operators.skew import salted_join, split_hot_groups
from candlewick.prices.mart import bull_signal, add_moving_averages
from candlewick.schemas import BAR_KEY, MEASURES, BAR_WITHOUT_TIMESTAMP

IS_VALID_INTERVAL = (
    "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
)
_REVISION_KEY = [*BAR_KEY, "revised_at"]


def prices_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the bars valid at ``as_of``, keeping the latest version if several overlap."""
    has_started = F.col("valid_from") <= timestamp_literal(as_of)
    not_expired = F.expr(IS_OPEN) | (F.col("valid_to") > timestamp_literal(as_of))
    valid = history.where(has_started & not_expired).select(
        *BAR_WITHOUT_TIMESTAMP.names, "valid_from"
    )
    return greatest_per_key(valid, BAR_KEY, ["valid_from", *MEASURES])


def signal_restatements(history: DataFrame, then: datetime, now: datetime) -> DataFrame:
    """Return the bars whose close, 20-row SMA or signal flag differs between two as-of times."""
    as_of_times = {"then": then, "now": now}
    states = union_with_label(
        {name: prices_as_of(history, ts) for name, ts in as_of_times.items()}, "state"
    )
    # Each state has one row per symbol and day. The window and the comparison share one shuffle.
    closes = states.select("state", *BAR_KEY, "close").repartition("symbol")
    series_window = Window.partitionBy("symbol", "state").orderBy("price_date")
    signal_values = F.struct("close", "sma_20", bull_signal().alias("flag"))
    comparison_columns = [
        F.col(state)[column].alias(f"{column}_{state}")
        for column in ("close", "sma_20", "flag")
        for state in as_of_times
    ]
    return (
        add_moving_averages(closes, series_window, {"sma_5": 5, "sma_20": 20})
        .withColumns(
            {
                name: F.when(F.col("state") == name, signal_values)
                for name in as_of_times
            }
        )
        .groupBy(*BAR_KEY)
        .agg(*(F.max(name).alias(name) for name in as_of_times))
        .where(F.col("then") != F.col("now"))
        .select(*BAR_KEY, *comparison_columns)
    )


def price_revisions(history: DataFrame) -> DataFrame:
    """Return the distinct measure changes where one version starts exactly as another ends."""
    ending, starting = _version_boundaries(history)
    changes = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col("old")[measure].alias("old_value"),
            F.col("new")[measure].alias("new_value"),
        )
        for measure in MEASURES
    ]
    return (
        salted_join(ending, starting, _REVISION_KEY, copies_matter=False)
        .where("old <> new")
        .select(*_REVISION_KEY, F.inline(F.array(*changes)))
        .where("old_value IS DISTINCT FROM new_value")
        .distinct()
    )


def lookback_coverage(history: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Return the fraction of past revisions that each lookback window (in days) would capture.

    Every run reloads and versions its entire lookback window, so this shows what a shorter, cheaper
    window would have missed.
    """
    age_days = F.datediff(F.col("revised_at").cast("date"), "price_date")
    coverage_counts = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            F.count("*").alias("n_revisions"),
            F.count_if(age_days <= days).alias("n_caught"),
        )
        for days in lookbacks
    ]
    ending, starting = _version_boundaries(history)
    measures = F.coalesce("old", "new")
    # Unless all values are equal, at least one old/new pair differs, so no join is needed.
    is_revision = (
        (F.count("old") > 0)
        & (F.count("new") > 0)
        & (F.min(measures) != F.max(measures))
    )
    return (
        ending.unionByName(starting, allowMissingColumns=True)
        .groupBy(_REVISION_KEY)
        .agg(is_revision.alias("is_revision"))
        .where(F.col("is_revision") & ~has_null(BAR_KEY))
        .agg(F.array(*coverage_counts).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("caught_share", F.try_divide("n_caught", "n_revisions"))
    )


def compact_versions(history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions with equal measures, dropping invalid intervals.

    Uses gaps-and-islands grouping, with each key's versions sorted by measures and then by time. A
    new island begins when a version's (measures, start) exceeds every preceding (measures, end).
    """
    valid_versions = history.where(IS_VALID_INTERVAL).select(
        *BAR_KEY, F.struct(*MEASURES).alias("measures"), "valid_from", "valid_to"
    )
    start, end = (
        F.struct("measures", bound.alias("edge"))
        for bound in (_start_bound(), _end_bound())
    )
    return (
        with_row_numbers(
            split_hot_groups(valid_versions, BAR_KEY), ["measures", "valid_from"]
        )
        .max_before(end, "reach")
        .running_sum(F.when(F.col("reach") >= start, 0).otherwise(1), "stretch")
        .rows()
        .groupBy(*BAR_KEY, "stretch")
        .agg(
            F.any_value("measures").alias("measures"),
            F.min("valid_from").alias("valid_from"),
            F.max(_end_bound())["time"].alias("valid_to"),
            F.count("*").alias("n_versions"),
        )
        .select(*BAR_KEY, "measures.*", "valid_from", "valid_to", "n_versions")
    )


def timeline_problems(history: DataFrame) -> DataFrame:
    """Report gaps, overlaps, invalid intervals and missing or multiple open versions per key."""
    is_valid = F.expr(IS_VALID_INTERVAL)
    n_open = F.count_if(F.expr(IS_OPEN))
    checks = {
        "no_open": n_open == 0,
        "several_open": n_open > 1,
        "bad_interval": F.bool_or(~is_valid),
        "overlap": F.bool_or(is_valid & (F.col("reach") > _start_bound())),
        "gap": F.bool_or(is_valid & (F.col("reach") < _start_bound())),
    }
    versions = history.select(*BAR_KEY, "valid_from", "valid_to")
    return (
        with_row_numbers(split_hot_groups(versions, BAR_KEY), ["valid_from"])
        .max_before(F.when(is_valid, _end_bound()), "reach")
        .rows()
        .groupBy(*BAR_KEY)
        .agg(
            F.array(*(F.when(failed, name) for name, failed in checks.items())).alias(
                "problems"
            ),
            F.count("*").alias("n_versions"),
        )
        .select(*BAR_KEY, F.explode("problems").alias("problem"), "n_versions")
        .where("problem IS NOT NULL")
    )


def reconcile(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the raw table with the open versions, counting keys by symbol and status.

    ``missed_change`` flags values that changed in the raw table without a newer ``ingested_at``,
    which a timestamp-based snapshot cannot detect.
    """
    bar_columns = BAR_WITHOUT_TIMESTAMP.names
    combined = raw.select(
        *bar_columns, "ingested_at", F.lit(True).alias("is_raw")
    ).unionByName(
        history.where(IS_OPEN).select(
            *bar_columns, "valid_from", F.lit(False).alias("is_raw")
        ),
        allowMissingColumns=True,
    )
    distinct_bars = combined.groupBy(*bar_columns).agg(
        F.bool_or("is_raw").alias("in_raw"),
        F.bool_or(~F.col("is_raw")).alias("in_history"),
        F.max("ingested_at").alias("ingested_at"),
        F.max("valid_from").alias("valid_from"),
    )
    status = (
        F.when(~F.bool_or("in_history"), "not_in_history")
        .when(~F.bool_or("in_raw"), "not_in_raw")
        .when(F.max("ingested_at") > F.max("valid_from"), "pending")
        .when(~F.bool_and("in_history"), "missed_change")
        .otherwise("in_step")
    )
    return (
        distinct_bars.groupBy(*BAR_KEY)
        .agg(status.alias("status"))
        .groupBy("symbol", "status")
        .agg(
            F.count("*").alias("n_keys"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )


def _start_bound() -> Column:
    return F.struct(F.lit(False).alias("never"), F.col("valid_from").alias("time"))


def _end_bound() -> Column:
    """Return an end bound comparable with start bounds. Open ends sort after every timestamp."""
    return F.struct(F.expr(IS_OPEN).alias("never"), F.col("valid_to").alias("time"))


def _version_boundaries(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ending (``old``) and starting (``new``) measures by key and ``revised_at``."""

    def select_boundary(versions: DataFrame, time_column: str, alias: str) -> DataFrame:
        revised_at = F.col(time_column).alias("revised_at")
        return versions.select(*BAR_KEY, revised_at, F.struct(*MEASURES).alias(alias))

    ending = select_boundary(history.where("valid_to > valid_from"), "valid_to", "old")
    return ending, select_boundary(history, "valid_from", "new")
