"""Test helpers for inspecting a job's write plans and output files."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter


@contextmanager
def plans_written() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write in the context, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer: DataFrameWriter, path: str):
        with redirect_stdout(StringIO()) as buffer:
            writer._df.explain()
        plans[path] = buffer.getvalue()
        return original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def read_rows_by_file(df: DataFrame, *columns: str) -> list[list[tuple]]:
    """Read ``columns`` from each input file of ``df`` in path order, preserving row order."""
    arrow_tables = (
        pq.read_table(urlparse(file).path) for file in sorted(df.inputFiles())
    )
    return [
        list(zip(*(table[name].to_pylist() for name in columns)))
        for table in arrow_tables
    ]
