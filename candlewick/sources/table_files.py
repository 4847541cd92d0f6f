"""Track which Parquet folders make up the current version of a table.

Every write goes to a new folder under ``<table>/data``. A small numbered manifest under
``<table>/versions`` then lists the active folders. The highest-numbered manifest is current.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from candlewick.sources.folder import Folder

# Partition names, or None for all partitions.
Partitions = Collection[str] | None


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its folders by partition, or its initial ``seed`` paths.

    Version 0 means the table doesn't exist. Streams record their micro-batch ID in ``increment``.
    """

    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    seed: Sequence[str] = ()
    increment: str | None = None


class TableFiles:
    """The data folders and version manifests of one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.data = f"{path}/data"
        self._notes = Folder(spark, f"{path}/versions")

    def current(self) -> TableVersion:
        """Return the latest version."""
        manifests = self._notes.names()
        return (
            TableVersion(**self._notes.read_note(manifests[-1]))
            if manifests
            else TableVersion()
        )

    def switch_to(self, version: TableVersion) -> None:
        """Commit ``version``, unless another writer has already committed that version number."""
        self._notes.add_note(f"{version.number:010d}.json", asdict(version))

    def paths(self, version: TableVersion, partitions: Partitions = None) -> list[str]:
        """Return the paths for ``partitions``. Seed paths are unpartitioned, so always included."""
        names = sorted(version.partitions if partitions is None else partitions)
        folders = (
            folder for name in names for folder in version.partitions.get(name, [])
        )
        return [*version.seed, *(f"{self.data}/{folder}" for folder in folders)]
