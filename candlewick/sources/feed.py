"""Column resolution, validation and parsing for provider downloads.

Header layouts vary, so measure positions are resolved once per download and joined to its lines.
Each download is processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import parse_date, parse_measure
from candlewick.functions.text import header_name, is_blank, position_of, ticker_symbol
from candlewick.functions.times import LOOKBACK_DAYS, in_lookback
from candlewick.operators.quality import has_null
from candlewick.operators.skew import lookup_join, split_by_counts
from candlewick.schemas import BAR, MEASURES

REQUIRED_MEASURES = ("open", "high", "low", "close")
POSITION_COLUMNS = {measure: f"{measure}_at" for measure in MEASURES}
_DOWNLOAD_KEY = ["download_id"]


def resolve_download_layouts(downloads: DataFrame) -> DataFrame:
    """Add ``symbol`` and each measure's position in ``cells``, or null if the column is missing.

    If the top level of a two-level header contains the symbol, only that symbol's columns are used.
    """
    symbol = F.col("symbol")
    has_symbol_header = F.coalesce(F.array_contains("header_top", symbol), F.lit(False))
    normalized_names = F.transform(
        "header_names",
        lambda name, i: F.when(
            ~has_symbol_header | (F.get("header_top", i) == symbol), header_name(name)
        ),
    )
    return (
        downloads.withColumn("symbol", ticker_symbol("ticker"))
        .withColumn("names", normalized_names)
        .withColumns(
            {
                column: position_of("names", measure)
                for measure, column in POSITION_COLUMNS.items()
            }
        )
        .drop("ticker", "header_top", "header_names", "names")
    )


def classify_downloads(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each download's layout, ``n_rows`` and ``status`` (``ok`` or the skip reason).

    A blank date invalidates only its line, and a malformed number only its cell. An unparseable
    date means the response isn't a price table, so the entire download is skipped.
    """
    is_bad_date = _parse_line_date().isNull() & ~is_blank(F.col("date_text"))
    line_stats = lines.groupBy("download_id").agg(
        F.count("*").alias("n_rows"), F.bool_or(is_bad_date).alias("has_bad_date")
    )
    status = (
        F.when(F.col("error_text").isNotNull(), "failed")
        .when(F.col("n_rows").isNull(), "empty")
        .when(
            has_null([POSITION_COLUMNS[measure] for measure in REQUIRED_MEASURES]),
            "missing_column",
        )
        .when(F.col("has_bad_date"), "bad_date")
        .otherwise("ok")
    )
    return (
        resolve_download_layouts(downloads)
        .join(line_stats, "download_id", "left")
        .withColumns({"status": status, "n_rows": F.zeroifnull("n_rows")})
        .drop("has_bad_date")
    )


def get_skipped_lines(classified_downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of skipped downloads, with each download's run date and status."""
    skipped_df = classified_downloads.where("status <> 'ok'").select(
        "download_id", "run_date", "status"
    )
    return (
        split_by_counts(lines, _DOWNLOAD_KEY, classified_downloads)
        .lookup(skipped_df, "inner")
        .rows()
    )


def get_usable_lines(
    classified_downloads: DataFrame,
    lines: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return lines of usable downloads within their run's lookback, with a string column per measure.

    A missing adjusted close column defaults to the close, and a missing volume column to zero.
    Nulls in existing columns are preserved.
    """
    usable_df = classified_downloads.where("status = 'ok'").withColumn(
        POSITION_COLUMNS["adj_close"],
        F.coalesce(POSITION_COLUMNS["adj_close"], POSITION_COLUMNS["close"]),
    )
    cells = {measure: _get_measure_cell(measure) for measure in MEASURES}
    cells["volume"] = F.when(F.isnull(POSITION_COLUMNS["volume"]), "0").otherwise(
        cells["volume"]
    )
    return (
        split_by_counts(lines, _DOWNLOAD_KEY, classified_downloads)
        .lookup(usable_df, "inner")
        .rows()
        .withColumn("price_date", _parse_line_date())
        .where(in_lookback(F.col("price_date"), F.col("run_date"), lookback_days))
        .withColumns({**cells, "ingested_at": F.col("fetched_at")})
        .select(*BAR.names, "download_id", "line_no")
    )


def parse_bars(lines: DataFrame) -> DataFrame:
    """Parse lines from :func:`get_usable_lines` into typed bars."""
    parsed_measures = {measure: parse_measure(F.col(measure)) for measure in MEASURES}
    return lines.withColumns(parsed_measures).select(BAR.names)


def build_value_report(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count valid, blank, malformed and missing-column values per symbol and measure."""

    def count_values(measure: str) -> Column:
        n_present = F.count(POSITION_COLUMNS[measure])
        n_non_blank = F.count_if(~is_blank(_get_measure_cell(measure)))
        n_valid = F.count(parse_measure(_get_measure_cell(measure)))
        return F.struct(
            F.lit(measure).alias("measure"),
            n_valid.alias("n_valid"),
            (n_present - n_non_blank).alias("n_blank"),
            (n_non_blank - n_valid).alias("n_junk"),
            (F.count("*") - n_present).alias("n_absent"),
        )

    return (
        lookup_join(lines, resolve_download_layouts(downloads), _DOWNLOAD_KEY, "inner")
        .groupBy("symbol")
        .agg(F.array(*map(count_values, MEASURES)).alias("tallies"))
        .select("symbol", F.inline("tallies"))
    )


def _parse_line_date() -> Column:
    return parse_date(F.col("date_text"))


def _get_measure_cell(measure: str) -> Column:
    return F.try_element_at("cells", POSITION_COLUMNS[measure])
