"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory. A small JSON manifest in `_versions` lists the
subdirectories of each table, and readers use the highest-numbered manifest. A commit is therefore
a single rename, a failed job leaves no visible changes, and no data is ever overwritten or deleted.
A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, regexp_extract
from pyspark.sql.types import StructType

from martwright.model.retail import TABLES
from martwright.model.spec import Table
from martwright.operators.sizing import shuffle_partitions
from martwright.sources.filesystem import Location, escape_globs
from martwright.sources.scratch import create_scratch_folder

# Subdirectory for streaming checkpoints.
STREAMS_FOLDER = "_streams"

_PART = "part"


class Snapshot:
    """A point-in-time view of a warehouse's tables and job progress metadata (`marks`)."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.marks: dict = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, table: Table | str) -> bool:
        return str(table) in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    @property
    def stored_tables(self) -> list[Table]:
        """The model's tables as stored in this snapshot."""
        return [table for table in TABLES if table in self]

    def stored_name(self, table: Table) -> str:
        return table.name

    def was_written(self, table: Table | str) -> bool:
        """Return whether the table exists and has been written to, not just created."""
        return table in self and bool(self._tables[str(table)]["folders"])

    def read(self, table: Table | str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting column expressions such as "email AS buyer"."""
        if table not in self:
            raise LookupError(f"{self.root} has no table {table}")
        df = self._scan(table, self._tables[str(table)]["folders"])
        return df.selectExpr(*columns) if columns else df

    def is_in_parts(self, table: Table | str) -> bool:
        return any(
            f"/{_PART}=" in folder for folder in self._tables[str(table)]["folders"]
        )

    def read_parts(self, table: str, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions of a table written with `Transaction.replace_parts`."""
        dir_names = {f"{_PART}={partition}" for partition in partitions}
        folders = self._tables[table]["folders"]
        return self._scan(
            table, [folder for folder in folders if _basename(folder) in dir_names]
        )

    def _schema(self, table: Table | str) -> str:
        columns = self._tables[str(table)]["columns"]
        return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

    def _scan(self, table: Table | str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(table))
        df = reader.parquet(
            *(escape_globs(f"{self.root}/{folder}") for folder in folders)
        )
        return df if folders else df.limit(0)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes, which others see only after the commit.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, copy.deepcopy(manifest))
        self._inherited = {
            folder for entry in self._tables.values() for folder in entry["folders"]
        }

    def create(self, table: Table | str, schema: StructType | str) -> None:
        """Create an empty table. If it exists, add any missing columns, which read as null."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        entry = self._tables.setdefault(str(table), {"columns": {}, "folders": []})
        for field in fields:
            entry["columns"].setdefault(field.name, field.dataType.simpleString())

    def append(
        self,
        table: Table | str,
        rows: DataFrame,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append rows, cast to the table's schema by column name, and return them as written.

        After a table's first write, empty writes are left out of the manifest, so a long-running
        stream does not make every reader open an empty directory per batch.

        `keep` filters the rows after they are written, so it benefits from column pruning. Unless
        it returns the same DataFrame object, its result is written to a new directory and only
        that directory is added to the manifest.
        """
        folder = self._new_folder(table)
        self._conform(table, rows).write.parquet(f"{self.root}/{folder}")
        written_df = self._scan(table, [folder])
        if keep and (filtered_df := keep(written_df)) is not written_df:
            return self.append(table, filtered_df)
        if not (self.was_written(table) and written_df.isEmpty()):
            self._tables[str(table)]["folders"].append(folder)
        return written_df

    def replace(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._tables.pop(str(table), None)
        return self.append(table, rows)

    def replace_parts(
        self, table: str, rows: DataFrame, partition: Column, *range_by: str
    ) -> None:
        """Overwrite the partitions present in `rows` without reading the others.

        Rows are range-partitioned by `partition` and `range_by`, so each table partition gets few
        files while a large one is still spread across tasks.
        """
        folder = self._new_folder(table)
        path = f"{self.root}/{folder}"
        keyed_df = self._conform(table, rows).withColumn(_PART, partition)
        repartitioned_df = keyed_df.repartitionByRange(
            shuffle_partitions(rows), _PART, *range_by
        )
        repartitioned_df.write.partitionBy(_PART).parquet(path)
        written = [
            name
            for name in Location(self.spark, path).children()
            if f"{_PART}=" in name
        ]
        unchanged = [
            old
            for old in self._tables[table]["folders"]
            if _basename(old) not in written
        ]
        self._tables[table]["folders"] = unchanged + [
            f"{folder}/{subdir}" for subdir in written
        ]

    def read_appended(self, table: str, consumer: str) -> DataFrame:
        """Return the rows appended since `consumer` last read, or all rows after a rewrite."""
        folders = self._tables[table]["folders"]
        last_read = self.notes(table).get(f"read_by_{consumer}")
        unread = (
            folders[folders.index(last_read) + 1 :] if last_read in folders else folders
        )
        if folders:
            self.notes(table)[f"read_by_{consumer}"] = folders[-1]
        return self._scan(table, unread)

    def rewrite(self, table: str, source: Snapshot) -> None:
        """Rewrite a table from `source`, preserving its partitioning and metadata."""
        self._tables.pop(table, None)
        df = source.read(table)
        if source.is_in_parts(table):
            partition = regexp_extract(input_file_name(), f"/{_PART}=([^/]*)/[^/]*$", 1)
            self.replace_parts(table, df, partition, df.columns[0])
        else:
            self.append(table, df)
        self.notes(table).update(source._tables[table].get("notes", {}))

    def additions(self) -> Snapshot:
        """Return a snapshot of the same tables with only the rows written in this transaction."""
        tables = copy.deepcopy(self._tables)
        for entry in tables.values():
            entry["folders"] = [
                path for path in entry["folders"] if path not in self._inherited
            ]
        return Snapshot(self.spark, self.root, {"tables": tables})

    def notes(self, table: Table | str) -> dict:
        """Return the metadata jobs store about the table's rows. `replace` clears it."""
        return self._tables[str(table)].setdefault("notes", {})

    def manifest(self) -> dict:
        return {"tables": self._tables, "marks": self.marks}

    def _conform(self, table: Table | str, rows: DataFrame) -> DataFrame:
        if table not in self:
            self.create(table, rows.schema)
        return rows.to(StructType.fromDDL(self._schema(table)))

    @staticmethod
    def _new_folder(table: Table | str) -> str:
        return f"{table}/{uuid.uuid4().hex}"


class Warehouse:
    """A warehouse directory. Without `root`, uses a temporary one scoped to the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none.

        Versions are consecutive, so an exponential search avoids listing every manifest.
        """
        upper = 1
        while self._manifest_file(upper).exists():
            upper *= 2
        versions = range(upper // 2 + 1, upper)
        idx = bisect.bisect_left(
            versions, True, key=lambda n: not self._manifest_file(n).exists()
        )
        return upper // 2 + idx

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        version = self.version() if version is None else version
        return Snapshot(self.spark, self.root, self._manifest(version))

    @contextmanager
    def change(self, from_empty: bool = False) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes, if any, when the block exits cleanly."""
        version = self.version()
        base_manifest = self._manifest(version)
        txn = Transaction(self.spark, self.root, {} if from_empty else base_manifest)
        yield txn
        if txn.manifest() != base_manifest:
            temp_file = Location(
                self.spark, f"{self.root}/_versions/pending-{uuid.uuid4().hex}"
            )
            temp_file.write_text(json.dumps(txn.manifest(), indent=1))
            temp_file.move_to(self._manifest_file(version + 1))

    def reset(self) -> None:
        """Commit a version with no tables or job progress. Earlier versions stay readable."""
        with self.change(from_empty=True):
            pass

    def _manifest(self, version: int) -> dict:
        return json.loads(self._manifest_file(version).read_text()) if version else {}

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]
