"""Parquet tables with atomic commits.

Spark can neither merge into plain Parquet nor overwrite files that it is reading, so each change is
written to a new folder and then committed as a new table version. Unaffected partitions keep their
folders. A failed write leaves the table unchanged, and readers of earlier versions are unaffected.
Each table supports only one writer at a time.

Every table is also registered in the Spark catalog as a ``<namespace>.<table>`` view over its
folders.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from candlewick.operators.columns import conform_to_schema, empty_frame
from candlewick.operators.merge import PACKED_COLUMN, unpack, upsert
from candlewick.operators.ordered import sort_by_group_counts, sort_evenly
from candlewick.sources.folder import Folder
from candlewick.sources.scratch import create_scratch_folder
from candlewick.sources.table_files import Partitions, TableFiles, TableVersion

_PARTITION = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout.

    ``partition_by`` is a SQL expression that yields a low-cardinality, non-null number, date or
    boolean, whose string value is the partition name. ``sort_by`` sorts each write across its
    files. Columns prefixed with an underscore are internal and visible only to write operations.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def shown(self) -> StructType:
        """The schema exposed to readers, without internal columns."""
        return StructType(
            [field for field in self.schema if not field.name.startswith("_")]
        )


class Warehouse:
    """A root folder of tables and their catalog namespace. Both are created if missing."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "candlewick"):
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.namespace = namespace
        self._home = _location_clause(f"{self.root}/_namespace")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` {self._home}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse for a trial run."""
        return cls(spark, create_scratch_folder(spark), f"scratch_{uuid4().hex}")

    def table(self, spec: TableSpec) -> "Table":
        """Return a handle to the table described by ``spec``, which need not exist yet."""
        return Table(self, spec)

    def qualified(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view in this warehouse."""
        return f"`{self.namespace}`.`{name}`"

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view. It always reflects the current state of its source tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def create_view_of_folders(
        self, name: str, schema: StructType, paths: Sequence[str]
    ) -> None:
        """Create or replace a view over the given Parquet folders.

        Each folder is registered as a partition of the external table ``<name>_files``. The view
        filters on those partitions, so replacing it switches to the new folders atomically.
        """
        files_table = self.qualified(f"{name}_files")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {files_table} ({schema.toDDL()}) "
            f"USING parquet PARTITIONED BY (path_id STRING) {self._home}"
        )
        paths_by_id = {f"'{uuid5(NAMESPACE_URL, path).hex}'": path for path in paths}
        if clauses := [
            f"PARTITION (path_id = {key}) {_location_clause(paths_by_id[key])}"
            for key in paths_by_id
        ]:
            self.spark.sql(
                f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        predicate = f"path_id IN ({', '.join(paths_by_id)})" if paths_by_id else "false"
        self.create_view(
            name, f"SELECT * EXCEPT (path_id) FROM {files_table} WHERE {predicate}"
        )

    def view(self, name: str) -> DataFrame:
        """Read a view as a DataFrame."""
        return self.spark.table(self.qualified(name))


class Table:
    """A warehouse table. Reads return no rows until the first write."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._files = TableFiles(self._spark, f"{warehouse.root}/{spec.name}")

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value."""
        return (
            F.expr(self.spec.partition_by)
            if self.spec.partition_by
            else F.lit(_DEFAULT_PARTITION)
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._files.current().number > 0

    def increment(self) -> str | None:
        """Return the micro-batch ID recorded with the latest commit, if any."""
        return self._files.current().increment

    def partitions(self) -> list[str]:
        """Return the names of the existing partitions."""
        return sorted(self._files.current().partitions)

    def n_folders(self) -> int:
        """Return the number of folders in the current version."""
        return len(self._files.paths(self._files.current()))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        values = df.select(self.partition.alias(_PARTITION)).distinct()
        return sorted(
            name
            for (name,) in values.select(F.col(_PARTITION).cast("string")).collect()
        )

    def create_if_absent(self, seed_paths: Sequence[str] = ()) -> "Table":
        """Ensure the table exists and is registered in the catalog, preserving existing rows.

        With ``seed_paths``, a new table starts as a copy-on-write clone of those Parquet paths. The
        seed files are read in place until the first write copies them, and are never modified.
        """
        if self.exists():
            self._show(self._files.current())
        else:
            self._publish(
                TableVersion(
                    1, seed=[Folder(self._spark, path).uri() for path in seed_paths]
                )
            )
        return self

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions, unaffected by later writes."""
        version = self._files.current()
        df = self._scan(version, partitions).select(self.spec.shown.names)
        if version.seed and partitions is not None:
            return df.where(self.partition.isin(*partitions))
        return df

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
        increment: str | None = None,
    ) -> None:
        """Overwrite ``partitions`` (all by default) by applying ``transform`` to their rows.

        Output rows that belong to another partition are appended to it. While the table is still
        backed by its seed, ``transform`` receives every row and must pass unrelated rows through.

        Columns that are already correctly typed and aren't used for partitioning or sorting may be
        returned packed in ``PACKED_COLUMN``. They are unpacked after sorting.
        """
        version = self._files.current()
        folders = self._write(transform(self._scan(version, partitions)))
        for name, existing_folders in version.partitions.items():
            if partitions is not None and name not in partitions:
                folders[name] = existing_folders + folders.get(name, [])
        self._publish(TableVersion(version.number + 1, folders, increment=increment))

    def replace(self, df: DataFrame, partitions: Partitions = None) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``."""
        if partitions is None:
            self._publish(
                TableVersion(self._files.current().number + 1, self._write(df))
            )
        else:
            staged_df = conform_to_schema(df, self.spec.schema)
            is_retained = ~self.partition.isin(*partitions)
            self.rewrite(
                lambda existing: staged_df.union(existing.where(is_retained)),
                partitions,
            )

    def append(self, df: DataFrame, increment: str | None = None) -> None:
        """Append rows without rewriting existing data."""
        self.rewrite(
            lambda existing: conform_to_schema(df, self.spec.schema).union(existing),
            [],
            increment,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert one row per key. Existing and new rows for a key must be in the same partition.

        ``df`` may be evaluated twice, so materialize it first if it is expensive to compute.
        """
        staged_df = conform_to_schema(df, self.spec.schema)
        if not self.n_folders():
            self.append(staged_df)
        elif affected_partitions := self.partitions_of(staged_df):
            self.rewrite(
                lambda existing: upsert(existing, staged_df, keys), affected_partitions
            )

    def consolidate(self) -> None:
        """Compact partitions that appends have fragmented across multiple folders."""
        version = self._files.current()
        if fragmented := [
            name for name, folders in version.partitions.items() if len(folders) > 1
        ]:
            self.rewrite(lambda existing: existing, fragmented, version.increment)

    def superseded_folders(self) -> list[str]:
        """Return folders the current version doesn't reference, for a retention job to delete."""
        write_ids = Folder(self._spark, self._files.data).names()
        writes = (
            TableVersion(partitions=self._folders_of(write_id))
            for write_id in write_ids
        )
        active_paths = set(self._files.paths(self._files.current()))
        return [
            path
            for write in writes
            for path in self._files.paths(write)
            if path not in active_paths
        ]

    def _scan(self, version: TableVersion, partitions: Partitions) -> DataFrame:
        if paths := self._files.paths(version, partitions):
            return self._spark.read.schema(self.spec.schema).parquet(*paths)
        return empty_frame(self._spark, self.spec.schema)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write ``df`` to a new folder and return the output folders by partition."""
        write_id = uuid4().hex
        partition_cols = {_PARTITION: self.partition} if self.spec.partition_by else {}
        is_packed = PACKED_COLUMN in df.columns
        output_df = (
            df if is_packed else conform_to_schema(df, self.spec.schema)
        ).withColumns(partition_cols)
        if self.spec.sort_by:
            output_df = self._sorted(output_df, [*partition_cols])
        if is_packed:
            output_df = unpack(output_df, [*self.spec.schema.names, *partition_cols])
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self._files.data}/{write_id}"
        )
        return self._folders_of(write_id)

    def _sorted(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        first_key, *other_keys = self.spec.sort_by
        if isinstance(self.spec.schema[first_key].dataType, DateType):
            return sort_by_group_counts(df, [*partition_cols, first_key], other_keys)
        return sort_evenly(df, [*partition_cols, first_key, *other_keys])

    def _folders_of(self, write_id: str) -> dict[str, list[str]]:
        if not self.spec.partition_by:
            return {_DEFAULT_PARTITION: [write_id]}
        names = Folder(self._spark, f"{self._files.data}/{write_id}").names()
        return {
            name.removeprefix(f"{_PARTITION}="): [f"{write_id}/{name}"]
            for name in names
        }

    def _publish(self, version: TableVersion) -> None:
        self._files.switch_to(version)
        self._show(version)

    def _show(self, version: TableVersion) -> None:
        name = self.spec.name
        schema = self.spec.shown
        paths = self._files.paths(version)
        if version.seed:
            # A seed may be a single file, which would read as empty if registered as a partition.
            scans = (
                f"SELECT {', '.join(schema.names)} FROM parquet.`{path}`"
                for path in paths
            )
            self._warehouse.create_view(name, " UNION ALL ".join(scans))
        else:
            self._warehouse.create_view_of_folders(name, schema, paths)


def _location_clause(path: str) -> str:
    escaped = path.replace("'", r"\'")
    return f"LOCATION '{escaped}'"
