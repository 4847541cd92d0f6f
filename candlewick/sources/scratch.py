"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.folder import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPED_TEMP_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar(
    "short_lived_folders"
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that lasts until the application exits."""
    return _create_temp_folder(spark).path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created within this context on exit."""
    created_folders: list[TemporaryFolder] = []
    token = _SCOPED_TEMP_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_TEMP_FOLDERS.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, so it is computed only once."""
    return _materialize_to_folder(df, _create_temp_folder(df.sparkSession))


def materialize_step(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame
) -> DataFrame:
    """Materialize ``transform(df)`` and delete the intermediate scratch tables it created."""
    return RollingTable(df).advance(transform)


class RollingTable:
    """A DataFrame that is replaced on each iteration. Only the latest result is kept in storage."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._folder: TemporaryFolder | None = None

    def advance(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Materialize and return the transformed rows. On failure, the rows are left unchanged.

        Deletes the previous iteration's result and any scratch tables created by ``transform``.
        """
        folder = _create_temp_folder(self.rows.sparkSession)
        with short_lived_scratch():
            self.rows = _materialize_to_folder(transform(self.rows), folder)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return self.rows


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    _SCOPED_TEMP_FOLDERS.get([]).append(folder)
    return folder


def _materialize_to_folder(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    # Local mode runs on one machine, so the system temp folder serves as shared storage.
    return tempfile.gettempdir()
