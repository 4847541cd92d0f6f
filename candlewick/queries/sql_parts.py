"""Shared DuckDB SQL fragments for the ``_SQL`` constants that accompany the queries."""

from candlewick.schemas import BAR, MART, MEASURES

MEASURE_LIST = ", ".join(MEASURES)
BAR_LIST = ", ".join(BAR.names)
MART_LIST = ", ".join(MART.names)
MEASURES_DESC_SQL = ", ".join(f"{measure} DESC NULLS LAST" for measure in MEASURES)


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def date_sql(expr: str) -> str:
    """Build SQL that parses the leading ISO date in ``expr``, or yields NULL if invalid."""
    return rf"TRY_CAST(regexp_extract({strip_sql(expr)}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def measure_sql(expr: str) -> str:
    """Build SQL that parses decimal or scientific notation as ``DECIMAL(38, 8)``."""
    number = (
        rf"regexp_extract({strip_sql(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return f"TRY_CAST({number} AS DECIMAL(38, 8))"


def moving_average_sql(window_size: int) -> str:
    """Build SQL for the moving average close over ``w``, rounded half up in integer arithmetic."""
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    total = f"sum((close * 100000000)::HUGEINT) {frame}"
    count = f"count(close) {frame}"
    scaled_mean = f"sign({total}) * ((abs({total}) * 20000 + {count}) // (2 * {count}))"
    return f"(({scaled_mean})::DECIMAL(38, 0) * 0.000000000001)::DECIMAL(38, 12)"


def percent_change_sql(previous: str, current: str) -> str:
    """Build SQL for the percent change between two closes."""
    return f"(({current})::DOUBLE / nullif({previous}, 0)::DOUBLE - 1) * 100"


def series_sql(source: str = "raw_prices") -> str:
    """Build SQL that computes the mart columns and ``row_no`` from a table of bars."""
    return f"""(
    SELECT *, coalesce(sma_5 > sma_20, false)::INT AS bull_signal_cross
    FROM (
        SELECT *, {moving_average_sql(5)} AS sma_5, {moving_average_sql(20)} AS sma_20, {moving_average_sql(50)} AS sma_50,
            {percent_change_sql("lag(close, 5) OVER w", "close")} AS momentum_5d_pct
        FROM (
            SELECT upper(symbol) AS symbol, price_date, close, row_number() OVER (
                PARTITION BY upper(symbol) ORDER BY price_date NULLS LAST, close NULLS LAST
            ) AS row_no
            FROM {source})
        WINDOW w AS (PARTITION BY symbol ORDER BY row_no)))"""


def upserted_sql(target: str, source: str, order_by: str) -> str:
    """Build SQL for ``target`` after upserting the first ``source`` row per key by ``order_by``."""
    return f"""(
    WITH old AS (FROM {target}),
    winners AS (
        FROM {source} WHERE symbol IS NOT NULL AND price_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY {order_by}) = 1)
    SELECT {BAR_LIST} FROM old ANTI JOIN winners USING (symbol, price_date)
    UNION ALL
    SELECT {BAR_LIST}
    FROM winners LEFT JOIN (SELECT symbol, price_date FROM old) USING (symbol, price_date))"""


MERGED_BATCHES_SQL = upserted_sql(
    "raw_prices", "price_batches", "run_date DESC, row_id DESC"
)

TICKER_MENTIONS_SQL = f"""(
    SELECT list_id, upper({strip_sql("entry")}) AS symbol
    FROM (SELECT list_id, unnest(string_split(tickers, ',')) AS entry FROM ticker_lists)
    WHERE symbol <> '')"""
