"""Deduplication of price bars and aggregation to longer periods."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import LOOKBACK_DAYS, in_lookback
from candlewick.operators.merge import greatest_per_key
from candlewick.operators.quality import has_null
from candlewick.schemas import BAR, BAR_KEY, MEASURES, QUARTER, RANK


@dataclass(frozen=True)
class LoadStats:
    """Statistics needed before a load: the affected quarters and the count of null-key bars."""

    quarters: list[int]
    n_keyless: int

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions that compute both fields from bars."""
        quarters = F.sort_array(F.collect_set(F.expr(QUARTER)))
        return [
            quarters.alias("quarters"),
            F.count_if(has_null(BAR_KEY)).alias("n_keyless"),
        ]


def load_rank(
    run_date: Column,
    source_id: Column,
    file_id: Column | int = 0,
    line_no: Column | int = 0,
) -> Column:
    """Build a struct that sorts bars with the same key by load order. The greatest is the latest."""
    return F.struct(run_date, source_id, F.lit(file_id), F.lit(line_no)).cast(RANK)


def current_bars(raw: DataFrame) -> DataFrame:
    """Deduplicate stored bars to the latest ingested per key, breaking ties on the measures."""
    return greatest_per_key(raw.select(*BAR.names), BAR_KEY, ["ingested_at", *MEASURES])


def latest_bars_in_lookback(
    batches: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the latest loaded row per key, among rows within their own run's lookback window.

    Keys with no such row are returned with nulls in all other columns.
    """
    is_in_lookback = in_lookback(F.col("price_date"), F.col("run_date"), lookback_days)
    row = F.struct("run_date", "row_id", *MEASURES, "ingested_at")
    return (
        batches.where(~has_null(BAR_KEY))
        .withColumn("candidate", F.when(is_in_lookback, row))
        .groupBy(*BAR_KEY)
        .agg(F.max("candidate").alias("winner"))
        .select(*BAR_KEY, "winner.*")
    )


def reload_outcomes(latest_bars: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each key by the effect of upserting :func:`latest_bars_in_lookback` into ``raw``.

    The outcome is ``out_of_reach`` (outside the lookback), ``late`` (inserted before the symbol's
    latest stored date), ``new``, ``revised`` (a measure changes) or ``restamped`` (none changes).
    """
    measures = F.struct(*MEASURES)
    stored_measures = (
        raw.withColumn("measures", measures)
        .groupBy(*BAR_KEY)
        .agg(F.min("measures").alias("least"), F.max("measures").alias("most"))
    )
    latest_dates = raw.groupBy("symbol").agg(F.max("price_date").alias("newest_date"))
    is_new_key = F.col("least").isNull()
    outcome = (
        F.when(F.col("run_date").isNull(), "out_of_reach")
        .when(is_new_key & (F.col("newest_date") > F.col("price_date")), "late")
        .when(is_new_key, "new")
        .when((F.col("least") != measures) | (F.col("most") != measures), "revised")
        .otherwise("restamped")
    )
    return (
        latest_bars.join(stored_measures, list(BAR_KEY), "left")
        .join(latest_dates, "symbol", "left")
        .select(*BAR_KEY, outcome.alias("outcome"), "run_date", "close")
    )


def period_bars(
    raw: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate daily bars per upper-cased symbol, grain and period, ignoring null measures."""

    def date_if_not_null(measure: str) -> Column:
        return F.when(F.col(measure).isNotNull(), F.col("price_date"))

    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("price_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        current_bars(raw.withColumn("symbol", F.upper("symbol")))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_days"),
        )
    )
