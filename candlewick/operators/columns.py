"""Helpers for conforming DataFrames to a common schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in df.columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).where(F.lit(False)), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_as(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Conform zero or more DataFrames to ``schema`` and union them."""
    return union_all(
        [conform_to_schema(df, schema) for df in dfs] or [empty_frame(spark, schema)]
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, with each row's source name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def normalize_columns(
    df: DataFrame, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim and lower-case column names, replace spaces with underscores, then apply ``rename``.

    If several columns end up with the same name, only the first is kept.
    """
    normalized_names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    names = [(rename or {}).get(name, name) for name in normalized_names]
    deduped_names = [
        name if names.index(name) == i else "_repeat" for i, name in enumerate(names)
    ]
    return df.toDF(*deduped_names).drop("_repeat")


def flatten_groups(df: DataFrame, id_cols: Sequence[str], label_col: str) -> DataFrame:
    """Unpivot a two-level header into rows.

    All columns other than ``id_cols`` must be structs with the same fields. Each produces one row
    per input row, with its name in ``label_col`` and its fields as columns.
    """
    return df.unpivot(list(id_cols), None, label_col, "_group").select(
        *id_cols, label_col, "_group.*"
    )
