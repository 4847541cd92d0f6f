"""Track the paths a job reads."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameReader


@contextmanager
def folders_read() -> Iterator[list[str]]:
    """Record the warehouse table directories read inside the context."""
    original_read = DataFrameReader.parquet
    read_paths = []

    def record_read(reader: DataFrameReader, *paths: str):
        read_paths.extend(path for path in paths if "/data/" in path)
        return original_read(reader, *paths)

    with patch.object(DataFrameReader, "parquet", record_read):
        yield read_paths
