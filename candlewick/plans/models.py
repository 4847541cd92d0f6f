"""Jobs that build, test and incrementally refresh the price models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.columns import union_with_label
from candlewick.operators.quality import check_not_null, has_null, require_checks_passed
from candlewick.operators.skew import lookup_join
from candlewick.plans import tables
from candlewick.plans.history import snapshot
from candlewick.plans.load import RunSummary, load_batches
from candlewick.prices.mart import (
    WARMUP_ROWS,
    STAGING_COLUMNS,
    add_bull_signal,
    get_latest_closes,
    price_features,
    price_mart,
)
from candlewick.schemas import BAR_KEY
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Table, Warehouse

# Partition for bars with a null date, which sort last in their series.
_UNDATED_PARTITION = "0"


def create_staging_view(warehouse: Warehouse) -> DataFrame:
    """Create and return the staging view, which reflects raw table changes without a rebuild."""
    raw_table = warehouse.table(tables.RAW_PRICES).create_if_absent()
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in STAGING_COLUMNS.items()
    )
    query = f"SELECT {select_list} FROM {warehouse.qualified(raw_table.spec.name)}"
    warehouse.create_view(tables.STAGING_VIEW, query)
    return warehouse.view(tables.STAGING_VIEW)


def build_models(warehouse: Warehouse) -> None:
    """Rebuild the staging, features and mart models. A failed rebuild leaves its table intact."""
    features_table = warehouse.table(tables.FEATURES)
    features_table.replace(price_features(create_staging_view(warehouse)))
    warehouse.table(tables.MART).replace(add_bull_signal(features_table.read()))


def model_checks(warehouse: Warehouse) -> DataFrame:
    """Return the six not-null check results for the key columns of the three stored models."""
    models = {
        "staging": warehouse.view(tables.STAGING_VIEW),
        "features": warehouse.table(tables.FEATURES).read(),
        "mart": warehouse.table(tables.MART).read(),
    }
    # Only rows with null keys can fail, and predicate pushdown skips row groups that have none.
    has_null_key = has_null(BAR_KEY)
    results = {
        name: check_not_null(df.where(has_null_key), BAR_KEY)
        for name, df in models.items()
    }
    return union_with_label(results, "model").drop("n_rows")


def build_tested_models(warehouse: Warehouse) -> None:
    """Rebuild the models and raise ``DataQualityError`` if a test fails, without rolling back."""
    build_models(warehouse)
    require_checks_passed(model_checks(warehouse))


def transform(warehouse: Warehouse) -> None:
    """Rebuild the models, test them, and snapshot only if every test passes."""
    build_tested_models(warehouse)
    snapshot(warehouse)


def transform_report(warehouse: Warehouse, failed_tests: int) -> DataFrame:
    """Return a one-row summary of the mart and history tables after a transform."""
    mart_table = warehouse.table(tables.MART)
    history_table = warehouse.table(tables.HISTORY)
    return mart_table.read().agg(
        F.count("*").alias("mart_rows"),
        F.count_if(F.col("bull_signal_cross") == 1).alias("bullish_rows"),
        F.lit(failed_tests).alias("failed_tests"),
        F.lit(failed_tests == 0).alias("snapshot_taken"),
        history_table.read().agg(F.count("*")).scalar().alias("history_rows"),
        history_table.read(tables.OPEN_PARTITIONS)
        .agg(F.count("*"))
        .scalar()
        .alias("open_versions"),
    )


def affected_symbols(batch: DataFrame) -> DataFrame:
    """Return the distinct uppercase symbols affected by a batch.

    The result is materialized so Spark knows its size and, if it is small, can broadcast it instead
    of shuffling large tables.
    """
    valid_df = batch.where(~has_null(BAR_KEY))
    return materialize(valid_df.select(F.upper("symbol").alias("symbol")).distinct())


def last_stored_closes(
    raw_table: Table, quarters: list[str], symbols: DataFrame, n_rows: int
) -> DataFrame:
    """Return at least the latest ``n_rows`` closes per symbol in ``quarters``, where available.

    The two latest quarters almost always suffice. Older ones are read only for symbols with too few
    rows.
    """
    dated_quarters = sorted(
        (quarter for quarter in quarters if quarter != _UNDATED_PARTITION), key=int
    )
    older_quarters = dated_quarters[:-2]
    recent_df = raw_table.read(
        [quarter for quarter in quarters if quarter not in older_quarters]
    )
    closes_df = materialize(get_latest_closes(recent_df, n_rows, symbols))
    if not older_quarters:
        return closes_df.drop("age")
    incomplete_symbols = materialize(
        symbols.join(closes_df.where(F.col("age") == n_rows), "symbol", "left_anti")
    )
    if not incomplete_symbols.isEmpty():
        closes_df = closes_df.union(
            get_latest_closes(
                raw_table.read(older_quarters), n_rows, incomplete_symbols
            )
        )
    return closes_df.drop("age")


def load_and_refresh_mart(
    warehouse: Warehouse, batch: DataFrame, outline: RunSummary | None = None
) -> None:
    """Merge a batch into the raw table and incrementally refresh the mart.

    Only the symbols in the batch are recomputed. If the mart does not exist, all models are built.
    With a precomputed summary in ``outline``, the batch is read only to write its rows.
    """
    changed_quarters = load_batches(warehouse, batch, outline=outline)
    if not warehouse.table(tables.MART).exists():
        build_models(warehouse)
    elif changed_quarters:
        symbols = affected_symbols(outline.keys if outline else batch)
        _refresh_mart(warehouse, symbols, min(map(int, changed_quarters)))


def _refresh_mart(warehouse: Warehouse, symbols: DataFrame, first_quarter: int) -> None:
    """Recompute ``symbols`` from ``first_quarter`` onward, as a bar never affects earlier rows."""
    raw_table = warehouse.table(tables.RAW_PRICES)
    mart_table = warehouse.table(tables.MART)
    quarters = raw_table.partitions()
    refresh_quarters = [
        name
        for name in quarters
        if name == _UNDATED_PARTITION or int(name) >= first_quarter
    ]
    earlier_quarters = [name for name in quarters if name not in refresh_quarters]
    closes_df = raw_table.read(refresh_quarters).select(*BAR_KEY, "close")
    if earlier_quarters:
        closes_df = closes_df.unionByName(
            last_stored_closes(raw_table, earlier_quarters, symbols, WARMUP_ROWS)
        )
    # Materialize because the mart is sorted on write, and sorting reads its input twice.
    refreshed_df = materialize(
        price_mart(closes_df, symbols).where(
            mart_table.partition.isin(refresh_quarters)
        )
    )
    mart_table.rewrite(
        lambda existing_df: lookup_join(
            existing_df, symbols, ["symbol"], "left_anti"
        ).unionByName(refreshed_df),
        refresh_quarters,
    )
