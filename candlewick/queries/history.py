"""Queries that maintain and read the SCD Type 2 price history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.history import audits, versions
from candlewick.plans import history, tables
from candlewick.queries.sql_parts import (
    BAR_LIST,
    MEASURES_DESC_SQL,
    MEASURE_LIST,
    moving_average_sql,
)
from candlewick.queries.trial import create_scratch_warehouse
from candlewick.schemas import MEASURES, TIMELINE
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse

THEN = datetime(2025, 4, 15)
NOW = datetime(2025, 7, 1)
LOOKBACKS = (1, 3, 7, 14, 30, 90, 180, 365)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next snapshot would close or insert."""
    inputs = Inputs(spark, data_dir)
    return versions.snapshot_changes(
        inputs.read("price_history"), inputs.read("raw_prices")
    )


def _snapshot_diff_sql(history_table: str, raw_table: str) -> str:
    return f"""
    WITH latest AS (
        SELECT {BAR_LIST} FROM {raw_table}
        QUALIFY row_number() OVER (PARTITION BY symbol, price_date
            ORDER BY ingested_at DESC NULLS LAST, {MEASURES_DESC_SQL}) = 1),
    reviewed AS (
        SELECT h.*, CASE WHEN valid_to IS NULL AND valid_from < latest.ingested_at
            THEN latest.ingested_at END AS closed_at
        FROM {history_table} h LEFT JOIN latest USING (symbol, price_date)),
    added AS (
        SELECT *, ingested_at AS updated_at, ingested_at AS valid_from, NULL::TIMESTAMP AS valid_to
        FROM latest ANTI JOIN (
            SELECT symbol, price_date FROM reviewed WHERE valid_to IS NULL
            GROUP BY ALL HAVING count(closed_at) = 0) USING (symbol, price_date))"""


SNAPSHOT_CHANGES_SQL = f"""{_snapshot_diff_sql("price_history", "raw_prices")}
SELECT 'update' AS change_type, {BAR_LIST}, valid_from, closed_at AS valid_to
FROM reviewed WHERE closed_at IS NOT NULL
UNION ALL SELECT 'insert', {BAR_LIST}, valid_from, valid_to FROM added"""


def snapshot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the raw table and return the full history."""
    warehouse = create_scratch_warehouse(
        Inputs(spark, data_dir), raw="raw_prices", history="price_history"
    )
    history.snapshot(warehouse)
    return warehouse.table(tables.HISTORY).read()


def snapshot_sql(history_table: str, raw_table: str) -> str:
    """Build the SQL for ``history_table`` after applying a snapshot of ``raw_table``."""
    return f"""({_snapshot_diff_sql(history_table, raw_table)}
    SELECT {BAR_LIST}, updated_at, valid_from, coalesce(valid_to, closed_at) AS valid_to, scd_id
    FROM reviewed
    UNION ALL
    SELECT *, md5(concat_ws('|', symbol, price_date, ingested_at, (SELECT count(*) FROM reviewed)))
    FROM added)"""


SNAPSHOT_PRICES_SQL = f"SELECT * FROM {snapshot_sql('price_history', 'raw_prices')}"


def first_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history created by an initial snapshot, with one open version per bar."""
    warehouse = create_scratch_warehouse(Inputs(spark, data_dir), raw="raw_prices")
    history.snapshot(warehouse)
    return warehouse.table(tables.HISTORY).read()


FIRST_PRICE_SNAPSHOT_SQL = f"""
SELECT * FROM {snapshot_sql("(FROM price_history LIMIT 0)", "raw_prices")}"""


def apply_history_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending manual corrections and return the full history."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, history="price_history")
    history.edit_history(warehouse, inputs.read("history_edits"))
    return warehouse.table(tables.HISTORY).read()


APPLY_HISTORY_EDITS_SQL = """
SELECT * REPLACE (coalesce(valid_to, (
    SELECT min(e.valid_to) FROM history_edits e
    WHERE e.scd_id = h.scd_id AND change_type IN ('update', 'delete'))) AS valid_to)
FROM price_history h
UNION ALL
SELECT * EXCLUDE (change_type) FROM history_edits ANTI JOIN price_history USING (scd_id)
WHERE change_type = 'insert'"""


def backfill_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history as if every daily batch had been loaded and snapshotted."""
    warehouse = Warehouse.scratch(spark)
    history.backfill_history(warehouse, Inputs(spark, data_dir).read("price_batches"))
    return warehouse.table(tables.HISTORY).read().select(TIMELINE.names)


DATED_BATCHES_SQL = """(
    SELECT *, ingested_at AS valid_from FROM price_batches
    WHERE symbol IS NOT NULL AND price_date IS NOT NULL AND ingested_at IS NOT NULL)"""

BACKFILL_PRICE_HISTORY_SQL = f"""
WITH standing AS (
    FROM {DATED_BATCHES_SQL}
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date, run_date ORDER BY row_id DESC) = 1)
SELECT symbol, price_date, {MEASURE_LIST}, valid_from,
    lead(valid_from) OVER (PARTITION BY symbol, price_date ORDER BY valid_from) AS valid_to
FROM standing s
WHERE NOT EXISTS (
    FROM standing e WHERE e.symbol = s.symbol AND e.price_date = s.price_date
        AND e.run_date < s.run_date AND e.valid_from >= s.valid_from)"""


def prices_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = THEN
) -> DataFrame:
    """Return a point-in-time view of the price table as of ``moment``."""
    pruned_history = Inputs(spark, data_dir).read(
        "price_history", versions.partition_filter_since(moment)
    )
    return audits.prices_as_of(pruned_history, moment)


def _as_of_sql(moment: datetime) -> str:
    return f"""
    SELECT symbol, price_date, {MEASURE_LIST}, valid_from FROM price_history
    WHERE valid_from <= TIMESTAMP '{moment}' AND coalesce(valid_to > TIMESTAMP '{moment}', true)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date ORDER BY valid_from DESC, {MEASURES_DESC_SQL}) = 1"""


PRICES_AS_OF_SQL = _as_of_sql(THEN)


def signal_restatements(
    spark: SparkSession, data_dir: str, then: datetime = THEN, now: datetime = NOW
) -> DataFrame:
    """Find previously published indicators that were changed by late-arriving or revised bars."""
    pruned_history = Inputs(spark, data_dir).read(
        "price_history", versions.partition_filter_since(min(then, now))
    )
    return audits.signal_restatements(pruned_history, then, now)


def _indicators_as_of_sql(moment: datetime) -> str:
    return f"""(
    SELECT symbol, price_date, close, {moving_average_sql(20)} AS sma_20,
        coalesce({moving_average_sql(5)} > sma_20, false)::INT AS flag
    FROM ({_as_of_sql(moment)}) WINDOW w AS (PARTITION BY symbol ORDER BY price_date))"""


SIGNAL_RESTATEMENTS_SQL = f"""
SELECT symbol, price_date, a.close AS close_then, b.close AS close_now,
    a.sma_20 AS sma_20_then, b.sma_20 AS sma_20_now, a.flag AS flag_then, b.flag AS flag_now
FROM {_indicators_as_of_sql(THEN)} a JOIN {_indicators_as_of_sql(NOW)} b USING (symbol, price_date)
WHERE a.close IS DISTINCT FROM b.close OR a.sma_20 IS DISTINCT FROM b.sma_20 OR a.flag <> b.flag"""


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value changes between consecutive versions, ignoring timestamp-only updates."""
    return audits.price_revisions(Inputs(spark, data_dir).read("price_history"))


PRICE_REVISIONS_SQL = " UNION ".join(f"""
    SELECT symbol, price_date, b.valid_from AS revised_at, '{measure}' AS measure,
        a.{measure} AS old_value, b.{measure} AS new_value
    FROM price_history a JOIN price_history b USING (symbol, price_date)
    WHERE a.valid_to = b.valid_from AND a.valid_to > a.valid_from
        AND a.{measure} IS DISTINCT FROM b.{measure}""" for measure in MEASURES)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the past revisions that each candidate lookback window would have captured."""
    return audits.lookback_coverage(
        Inputs(spark, data_dir).read("price_history"), LOOKBACKS
    )


LOOKBACK_COVERAGE_SQL = f"""
WITH revised AS (SELECT DISTINCT symbol, price_date, revised_at FROM ({PRICE_REVISIONS_SQL}))
SELECT *, n_caught / nullif(n_revisions, 0) AS caught_share
FROM (
    SELECT lookback_days, (SELECT count(*) FROM revised) AS n_revisions,
        (SELECT count(*) FROM revised WHERE revised_at::DATE <= price_date + lookback_days)
            AS n_caught
    FROM (SELECT unnest({list(LOOKBACKS)}) AS lookback_days))"""


def compact_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge versions with unchanged values and return the compacted history table."""
    warehouse = create_scratch_warehouse(
        Inputs(spark, data_dir), history="price_history"
    )
    history.compact_history(warehouse)
    return warehouse.table(tables.COMPACT_HISTORY).read()


_SOUND_VERSIONS_SQL = """(
    SELECT *, coalesce(valid_to, 'infinity') AS until, row_number() OVER () AS id
    FROM price_history WHERE until > valid_from)"""

COMPACT_PRICE_HISTORY_SQL = f"""
WITH sound AS (SELECT *, [{MEASURE_LIST}] AS measures FROM {_SOUND_VERSIONS_SQL}),
starts AS (
    SELECT DISTINCT symbol, price_date, measures, valid_from AS start FROM sound s
    WHERE NOT EXISTS (
        FROM sound e WHERE e.symbol = s.symbol AND e.price_date = s.price_date
            AND e.measures IS NOT DISTINCT FROM s.measures
            AND e.valid_from < s.valid_from AND e.until >= s.valid_from))
SELECT s.symbol, s.price_date, {MEASURE_LIST}, start AS valid_from,
    nullif(max(until), 'infinity') AS valid_to, count(*) AS n_versions
FROM sound s ASOF JOIN starts t ON s.symbol = t.symbol AND s.price_date = t.price_date
    AND s.measures::VARCHAR = t.measures::VARCHAR AND s.valid_from >= t.start
GROUP BY ALL"""


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose versions don't form a contiguous timeline with exactly one open version."""
    return audits.timeline_problems(Inputs(spark, data_dir).read("price_history"))


HISTORY_INTEGRITY_CHECK_SQL = f"""
WITH sound AS MATERIALIZED {_SOUND_VERSIONS_SQL},
counts AS (
    SELECT symbol, price_date, count(*) AS n_versions, count(*) - count(valid_to) AS n_open,
        count(*) FILTER (coalesce(valid_to, 'infinity') > valid_from) AS n_sound
    FROM price_history GROUP BY ALL),
problems AS (
    SELECT symbol, price_date, 'no_open' AS problem FROM counts WHERE n_open = 0
    UNION SELECT symbol, price_date, 'several_open' FROM counts WHERE n_open > 1
    UNION SELECT symbol, price_date, 'bad_interval' FROM counts WHERE n_sound < n_versions
    UNION SELECT symbol, price_date, 'overlap' FROM sound a JOIN sound b USING (symbol, price_date)
        WHERE a.id < b.id AND a.valid_from < b.until AND b.valid_from < a.until
    UNION SELECT symbol, price_date, 'gap' FROM sound a JOIN sound b USING (symbol, price_date)
        WHERE b.until > a.until
        GROUP BY symbol, price_date, a.until HAVING min(b.valid_from) > a.until)
SELECT symbol, price_date, problem, n_versions
FROM problems JOIN counts USING (symbol, price_date)"""


def reconcile_raw_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with the open versions to detect changes a snapshot would miss."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile(inputs.read("raw_prices"), inputs.read("price_history"))


RECONCILE_RAW_WITH_HISTORY_SQL = f"""
WITH stored AS (
    SELECT symbol, price_date, max(ingested_at) AS loaded_at,
        list([{MEASURE_LIST}]::VARCHAR) AS raw_values
    FROM raw_prices GROUP BY ALL),
versions AS (
    SELECT symbol, price_date, max(valid_from) AS opened_at,
        list([{MEASURE_LIST}]::VARCHAR) AS open_values
    FROM price_history WHERE valid_to IS NULL GROUP BY ALL)
SELECT symbol, CASE
        WHEN open_values IS NULL THEN 'not_in_history'
        WHEN raw_values IS NULL THEN 'not_in_raw'
        WHEN loaded_at > opened_at THEN 'pending'
        WHEN NOT list_has_all(open_values, raw_values) THEN 'missed_change'
        ELSE 'in_step' END AS status,
    count(*) AS n_keys, min(price_date) AS first_date, max(price_date) AS last_date
FROM stored FULL JOIN versions USING (symbol, price_date) GROUP BY ALL"""
