"""Read-only queries on stored models. No indicators are recomputed."""

from pyspark.sql import DataFrame

from candlewick.plans import tables
from candlewick.prices.dashboard import compare_raw_to_stored, stored_trend
from candlewick.sources.inputs import Inputs


def trend(inputs: Inputs, symbol: str) -> DataFrame:
    """Return one symbol's rows from the latest mart build, newest first."""
    return stored_trend(inputs.read(tables.MART.name), symbol)


def raw_against_features(inputs: Inputs) -> DataFrame:
    """Join the current raw closes to the latest features build, newest first."""
    raw, features = (
        inputs.read(spec.name) for spec in (tables.RAW_PRICES, tables.FEATURES)
    )
    return compare_raw_to_stored(raw, features)
