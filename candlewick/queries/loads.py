"""Queries that load price files and pending batches into the raw price table."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans import load, tables
from candlewick.queries.sql_parts import (
    MERGED_BATCHES_SQL,
    date_sql,
    measure_sql,
    strip_sql,
    upserted_sql,
)
from candlewick.queries.trial import create_scratch_warehouse
from candlewick.schemas import MEASURES
from candlewick.sources.inputs import Inputs
from candlewick.sources.price_files import parse_price_files


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price file line into a typed bar, mapping columns by the file's header."""
    return parse_price_files(Inputs(spark, data_dir).read("price_files")).drop(
        "run_date"
    )


def _fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))"""


def _field_sql(name: str) -> str:
    return f"fields[list_position(titles, '{name}')]"


FILE_LINES_SQL = rf"""(
    WITH files AS (
        SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: l <> '') AS lines
        FROM price_files),
    records AS (
        SELECT file_id, run_date, unnest(range(1, len(lines)))::INT AS line_no,
            {_fields_sql("unnest(lines[2:])")} AS fields,
            list_transform({_fields_sql("lines[1]")}, lambda f: lower({strip_sql("f")})) AS titles
        FROM files WHERE len(lines) > 1)
    SELECT file_id, run_date, line_no, nullif({_field_sql("symbol")}, '') AS symbol,
        {date_sql(_field_sql("price_date"))} AS price_date,
        {", ".join(f"{measure_sql(_field_sql(name))} AS {name}" for name in MEASURES)},
        CASE WHEN regexp_matches(stamp, '\d\d:\d\d.*(Z|[+-][\d:]+)$')
            THEN make_timestamp(epoch_us(TRY_CAST(stamp AS TIMESTAMPTZ)))
            WHEN contains(stamp, ':') THEN TRY_CAST(stamp AS TIMESTAMP) END AS ingested_at
    FROM (SELECT *, {strip_sql(_field_sql("ingested_at"))} AS stamp FROM records))"""

READ_PRICE_FILES_SQL = f"SELECT * EXCLUDE (run_date) FROM {FILE_LINES_SQL}"


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price files that contain no null keys and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    load.load_files(warehouse, inputs.read("price_files"))
    return warehouse.table(tables.RAW_PRICES).read()


_SOUND_LINES_SQL = f"""(
    FROM {FILE_LINES_SQL}
    QUALIFY bool_and(symbol IS NOT NULL AND price_date IS NOT NULL) OVER (PARTITION BY file_id))"""

LOAD_PRICE_FILES_SQL = "SELECT * FROM " + upserted_sql(
    "raw_prices", _SOUND_LINES_SQL, "run_date DESC, file_id DESC, line_no DESC"
)


def upsert_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per key from all pending batches and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    load.load_batches(warehouse, inputs.read("price_batches"))
    return warehouse.table(tables.RAW_PRICES).read()


UPSERT_PRICE_BATCHES_SQL = f"SELECT * FROM {MERGED_BATCHES_SQL}"


def load_runs_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches by run, rolling back any run with a null key, and return the load log."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    load.load_runs_strictly(warehouse, inputs.read("price_batches"))
    return warehouse.table(tables.LOAD_LOG).read().drop("error")


LOAD_RUNS_WITH_ROLLBACK_SQL = """
WITH runs AS (
    SELECT run_date, count(*) AS batch_rows, count(DISTINCT (symbol, price_date)) AS n_keys,
        bool_and(symbol IS NOT NULL AND price_date IS NOT NULL) AS sound
    FROM price_batches GROUP BY run_date),
first_loads AS (
    SELECT min(run_date) AS first_run
    FROM price_batches ANTI JOIN raw_prices USING (symbol, price_date)
    WHERE run_date IN (SELECT run_date FROM runs WHERE sound)
    GROUP BY symbol, price_date)
SELECT run_date, if(sound, 'committed', 'rolled_back') AS status, batch_rows, keys_inserted,
    if(sound, n_keys - keys_inserted, 0) AS keys_updated,
    (SELECT count(*) FROM raw_prices) + (sum(keys_inserted) OVER (ORDER BY run_date))::BIGINT
        AS table_rows
FROM (
    SELECT *, (SELECT count(*) FROM first_loads WHERE first_run = run_date) AS keys_inserted
    FROM runs)"""


def reload_lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each run's lookback window and classify each bar, e.g. as new, late or revised."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, raw="raw_prices")
    return load.reload_lookback(warehouse, inputs.read("price_batches"))


RELOAD_LOOKBACK_WINDOW_SQL = f"""
WITH winners AS (
    FROM price_batches WHERE price_date >= run_date - 365 AND price_date < run_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date ORDER BY run_date DESC, row_id DESC) = 1),
batch_keys AS (
    SELECT DISTINCT symbol, price_date FROM price_batches
    WHERE symbol IS NOT NULL AND price_date IS NOT NULL)
SELECT symbol, price_date, CASE
        WHEN w.run_date IS NULL THEN 'out_of_reach'
        WHEN count(r.symbol) = 0 THEN if(newest > price_date, 'late', 'new')
        WHEN bool_or({" OR ".join(f"r.{name} IS DISTINCT FROM w.{name}" for name in MEASURES)})
            THEN 'revised'
        ELSE 'restamped' END AS outcome, w.run_date, w.close
FROM batch_keys
LEFT JOIN winners w USING (symbol, price_date)
LEFT JOIN raw_prices r USING (symbol, price_date)
LEFT JOIN (SELECT symbol, max(price_date) AS newest FROM raw_prices GROUP BY symbol) USING (symbol)
GROUP BY symbol, price_date, newest, w.run_date, w.close"""
