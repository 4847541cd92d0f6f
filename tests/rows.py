"""Helpers for building small test tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.schemas import BAR, INPUTS


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after 2025-01-01 00:00."""
    return datetime(2025, 1, 1) + timedelta(hours=offset)


def bar(
    symbol: str | None,
    day_offset: int | None,
    close=None,
    at: float | None = 0,
    **overrides,
) -> dict:
    """Build a price bar dated ``day(day_offset)`` and ingested at ``hour(at)``."""
    return {
        "symbol": symbol,
        "price_date": None if day_offset is None else day(day_offset),
        "close": None if close is None else Decimal(str(close)),
        "ingested_at": None if at is None else hour(at),
        **overrides,
    }


def batch_row(row_id: int, run_day: int, *bar_args) -> dict:
    """Build a batch row from a :func:`bar`, with run date ``day(run_day)``."""
    return {"row_id": row_id, "run_date": day(run_day), **bar(*bar_args)}


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null.

    ``schema`` may also be the name of an input table or a DDL string.
    """
    if isinstance(schema, str):
        schema = INPUTS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_bars_from_closes(
    spark: SparkSession, closes: list, symbol: str = "A", step: int = 1
) -> DataFrame:
    """Create raw bars for one symbol from closing prices, spaced ``step`` days apart."""
    return make_df(
        spark, BAR, [bar(symbol, i * step, close) for i, close in enumerate(closes)]
    )


def append_input_file(input_dir: Path, table: str, rows: list) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(input_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUTS[table], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples (scalars for a single column), with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
