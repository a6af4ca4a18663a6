"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory in place exposes a partially written table to readers, and loses
the old data if the job fails. Instead, every write goes to a new ``load=`` directory, and a job
commits by adding a small *release* manifest that records the active folders and input progress::

    fct_orders/_loads/load=3f2a…/order_month=2026-05-01/part-….parquet
    fct_orders/_loads/load=9c41…/order_month=2026-06-01/part-….parquet
    _releases/0000000002.json

Files are immutable. Concurrent readers are supported, but only one writer at a time. A table's
directory also contains superseded loads, so its layout deliberately makes direct reads fail.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, xxhash64
from pyspark.sql.types import StructType

from runrate.operators.frames import null_safe_semi_join, null_safe_anti_join
from runrate.sources.folder import Folder, OwnedFolder
from runrate.sources.schemas import SchemaError
from runrate.sources.scratch import COMPRESSION_OPTIONS

Months = Collection[date | None]

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet readers ignore the loads directory and fail on the notice file, blocking direct reads.
_LOADS = "_loads"
_NOTICE = "READ_THIS_TABLE_BY_NAME.txt"

# Column holding each row's source file path, relative to the table's loads directory.
_FILE_COLUMN = "_file"

# Maximum number of loads per month partition, or per unpartitioned table, in a release.
MAX_LOADS = 16


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a large table: partitioned by month, then sorted by ``cluster_by``.

    ``private`` columns are internal to the jobs that maintain the table and hidden from readers.
    """

    month: str
    cluster_by: tuple[str, ...]
    private: tuple[str, ...] = ()


TABLE_LAYOUTS = {
    # The two private columns complete the key of each order line, so changes can be merged into
    # the fact table without storing a second copy of the largest table.
    "fct_orders": TableLayout(
        "order_month",
        ("client_id", "product_cat_desc"),
        private=("renewcode", "currency"),
    ),
    "fct_mrr_monthly": TableLayout("month_date", ("client_id", "product_cat_desc")),
    "mrr_monthly": TableLayout("month_date", ("client_id", "product_cat_desc")),
    "clean_orders": TableLayout(
        "order_month", ("client_id",), private=("order_month",)
    ),
    "revenue_lines": TableLayout("order_month", ("client_id",)),
    "fct_orders_changes": TableLayout(
        "order_month", ("change_id",), private=("order_month",)
    ),
    "clean_orders_changes": TableLayout(
        "order_month", ("change_id",), private=("order_month",)
    ),
}


class ConcurrentWriteError(RuntimeError):
    """Another job committed while this one ran. None of this job's writes are visible; retry it."""


def collect_distinct_months(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a month column, which is safe given its low cardinality."""
    return {month for (month,) in df.select(column).distinct().collect()}


def _release_file_name(number: int) -> str:
    return f"{number:010}.json"


def _get_parent_folder(path: str) -> str:
    return path.rpartition("/")[0]


def _parse_partition_month(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class Snapshot:
    """A read-only view of the tables in one release, unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: str, release: dict):
        self.spark = spark
        self.progress: dict = release["progress"]
        self._root = root
        self._tables: dict = release["tables"]
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._tables)

    def folders(self, table: str, months: Months | None = None) -> list[str]:
        """Return a table's data folders relative to ``_loads``, optionally filtered by month."""
        if table not in self:
            raise SchemaError(f"{self._root} has no table {table}")
        folders = self._tables[table]["folders"]
        return [
            folder
            for folder in folders
            if months is None or _parse_partition_month(folder) in months
        ]

    def changed_since(self, earlier: "Snapshot") -> list[str]:
        """Return the names of the tables added or modified since the ``earlier`` snapshot."""
        return [
            name
            for name in self.tables()
            if self._tables[name] != earlier._tables.get(name)
        ]

    def retired(self, table: str) -> list[str]:
        """Return the table's logically deleted files, whose rows have been rewritten elsewhere."""
        return self._tables[table].get("retired", [])

    def version(self, *tables: str) -> str:
        """Return a hash that changes whenever any of the given tables changes."""
        entries = json.dumps(
            [self._tables.get(table) for table in tables], sort_keys=True
        )
        return hashlib.sha256(entries.encode()).hexdigest()

    def read(
        self, table: str, months: Months | None = None, private: bool = False
    ) -> DataFrame:
        """Read a table, or only the given months. Filtering by month also prunes partitions."""
        df = self._open(table, self.folders(table, months)).drop(_FILE_COLUMN)
        return (
            df
            if private or table not in TABLE_LAYOUTS
            else df.drop(*TABLE_LAYOUTS[table].private)
        )

    def _open(self, table: str, folders: list[str]) -> DataFrame:
        """Read the live rows of ``folders``, adding a file path column that supports pruning."""
        # The folders are immutable, so reuse the DataFrame to avoid listing their files again.
        cache_key = (table, *folders)
        if cache_key not in self._opened:
            base_path = f"{self._root}/{table}/{_LOADS}"
            schema = StructType.fromJson(self._tables[table]["schema"])
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
            file_path = substring_index("_metadata.file_path", f"/{_LOADS}/", -1)
            self._opened[cache_key] = df.select(
                *schema.names, file_path.alias(_FILE_COLUMN)
            )
        df = self._opened[cache_key]
        retired_files = self.retired(table)
        return (
            df.filter(~col(_FILE_COLUMN).isin(retired_files)) if retired_files else df
        )


class Draft(Snapshot):
    """An uncommitted release. It reads its own writes, which other readers cannot see yet."""

    def __init__(
        self, spark: SparkSession, root: str, release: dict, loads: list[OwnedFolder]
    ):
        super().__init__(spark, root, release)
        self._loads = loads

    def replace(self, table: str, df: DataFrame, recluster: bool = True) -> None:
        """Overwrite a table with ``df``. Range-partitioned input does not need ``recluster``."""
        new_folders = self._write(table, df, recluster)
        self._tables[table] = {"schema": df.schema.jsonValue(), "folders": new_folders}

    def replace_months(
        self, table: str, df: DataFrame, months: Months, recluster: bool = True
    ) -> None:
        """Overwrite only the ``months`` partitions with ``df``, dropping any left without rows.

        Rows read directly from the table's own files do not need ``recluster``.
        """
        self._swap(
            table, self.folders(table, months), self._write(table, df, recluster)
        )

    def replace_rows(
        self,
        table: str,
        keys_df: DataFrame,
        df: DataFrame,
        months: Months | None = None,
    ) -> None:
        """Replace the rows matching ``keys_df`` with ``df``. All matches must be in ``months``.

        Only files that contain a match are rewritten (copy-on-write), so the cost scales with the
        number of keys rather than the size of the table.
        """
        existing_df = self._open(table, self.folders(table, months))
        matched_files_df = (
            null_safe_semi_join(existing_df, keys_df, keys_df.columns)
            .select(_FILE_COLUMN)
            .distinct()
        )
        matched_files = [file for (file,) in matched_files_df.collect()]
        unmatched_df = null_safe_anti_join(
            existing_df.filter(col(_FILE_COLUMN).isin(matched_files)).drop(
                _FILE_COLUMN
            ),
            keys_df,
            keys_df.columns,
        )
        new_folders = self._write(table, unmatched_df.unionByName(df))

        retired_files = {*self.retired(table), *matched_files}

        def is_fully_retired(folder: str) -> bool:
            names = Folder(
                self.spark, f"{self._root}/{table}/{_LOADS}/{folder}"
            ).names()
            return all(
                f"{folder}/{name}" in retired_files
                for name in names
                if name[0] not in "._"
            )

        self._tables[table]["retired"] = sorted(retired_files)
        retired_folders = filter(
            is_fully_retired, {_get_parent_folder(file) for file in matched_files}
        )
        self._swap(table, list(retired_folders), new_folders)

    def append(self, table: str, df: DataFrame) -> DataFrame | None:
        """Append to a table, creating it if needed. Return the written rows, or None if empty."""
        entry = self._tables.setdefault(
            table, {"schema": df.schema.jsonValue(), "folders": []}
        )
        new_folders = self._write(table, df)
        appended_df = self._open(table, new_folders).drop(_FILE_COLUMN)
        if not new_folders or (table not in TABLE_LAYOUTS and appended_df.isEmpty()):
            return None
        entry["folders"] += new_folders
        return appended_df

    def compact(self, table: str, tolerated: int = 1, spared: int = 0) -> None:
        """Compact each partition, or unpartitioned table, that has more than ``tolerated`` loads.

        The oldest ``spared`` loads, which tend to be the largest, are not rewritten.
        """
        folders_by_month = defaultdict(list)
        for folder in self.folders(table):
            folders_by_month[folder.partition("/")[2]].append(folder)
        fragmented = (
            folders for folders in folders_by_month.values() if len(folders) > tolerated
        )
        if to_compact := [
            folder for folders in fragmented for folder in folders[spared:]
        ]:
            df = self._open(table, to_compact).drop(_FILE_COLUMN)
            new_folders = self._write(
                table, df if table in TABLE_LAYOUTS else df.hint("rebalance")
            )
            self._swap(table, to_compact, new_folders)

    def forget(self, *tables: str) -> None:
        """Drop the given tables from the release, if they exist."""
        for table in tables:
            self._tables.pop(table, None)

    def _swap(
        self, table: str, old_folders: Collection[str], new_folders: list[str]
    ) -> None:
        entry = self._tables[table]
        removed = set(old_folders)
        entry["folders"] = [
            folder for folder in entry["folders"] if folder not in removed
        ] + new_folders
        if retired_files := [
            file
            for file in entry.pop("retired", [])
            if _get_parent_folder(file) not in removed
        ]:
            entry["retired"] = retired_files

    def _write(self, table: str, df: DataFrame, recluster: bool = True) -> list[str]:
        table_folder = Folder(self.spark, f"{self._root}/{table}")
        if not table_folder.has(_NOTICE):
            table_folder.write_text(
                _NOTICE, "The latest file in ../_releases lists the current loads.\n"
            )
        # The "x" prefix stops Spark from inferring a numeric type for the partition value.
        load = OwnedFolder(self.spark, f"{self._root}/{table}/{_LOADS}", "load=x")
        self._loads.append(load)
        layout = TABLE_LAYOUTS.get(table)
        if layout is None:
            df.write.options(**COMPRESSION_OPTIONS).parquet(load.location)
            return [load.name]

        # Range partitioning gives each file a narrow client range; the hash splits skewed clients.
        sort_columns = (layout.month, *layout.cluster_by)
        clustered_df = (
            df.repartitionByRange(*sort_columns, xxhash64(*df.columns))
            if recluster
            else df
        )
        writer = clustered_df.sortWithinPartitions(*sort_columns).write.options(
            **COMPRESSION_OPTIONS
        )
        writer.partitionBy(layout.month).parquet(load.location)
        partitions = (
            name for name in load.names() if name.startswith(f"{layout.month}=")
        )
        return [f"{load.name}/{partition}" for partition in partitions]


class Warehouse:
    """Reads and publishes the tables in the jobs' output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = Folder(spark, f"{self.root}/_releases")
        self._last_seen = 0
        self._own_loads: list[OwnedFolder] = []

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release, for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._latest())

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest release."""
        return self.snapshot().read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and commit it on exit, unless the block raises or changes nothing."""
        latest = self._latest()
        release = deepcopy(latest)
        draft = Draft(self.spark, self.root, release, self._own_loads)
        yield draft
        if release == latest:
            return
        for table in draft.tables():
            draft.compact(table, tolerated=MAX_LOADS, spared=1)
        release["number"] += 1
        try:
            self._releases.create_text(
                _release_file_name(release["number"]), json.dumps(release)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.root) from error

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own release and read it back."""
        with self.publish() as draft:
            draft.replace(table, df)
        return draft.read(table)

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List the folders and files that none of the last ``keep_releases`` releases use."""
        if keep_releases < 1:
            raise ValueError("The latest release must be kept")
        # Maps each folder in use to the files retired in every retained release that uses it.
        retired_by_folder: dict[str, set[str]] = {}
        latest = self._latest()["number"]
        for number in range(max(latest - keep_releases, 0) + 1, latest + 1):
            snapshot = Snapshot(self.spark, self.root, self._release(number))
            for table in snapshot.tables():
                base_path, retired_files = (
                    f"{self.root}/{table}/{_LOADS}",
                    snapshot.retired(table),
                )
                for folder in snapshot.folders(table):
                    files = {
                        f"{base_path}/{file}"
                        for file in retired_files
                        if _get_parent_folder(file) == folder
                    }
                    retired_by_folder[f"{base_path}/{folder}"] = (
                        files & retired_by_folder.get(f"{base_path}/{folder}", files)
                    )
        referenced_parents = set(map(_get_parent_folder, retired_by_folder))

        def list_partitions(parent: str) -> list[str]:
            names = Folder(self.spark, parent).names()
            return [f"{parent}/{name}" for name in names if "=" in name]

        tables = (
            name for name in Folder(self.spark, self.root).names() if name[0] != "_"
        )
        loads = (
            load
            for table in tables
            for load in list_partitions(f"{self.root}/{table}/{_LOADS}")
        )
        return [
            path
            for load in loads
            for folder in (
                list_partitions(load) if load in referenced_parents else [load]
            )
            for path in sorted(retired_by_folder.get(folder, [folder]))
            if Folder(self.spark, _get_parent_folder(path)).has(path.rpartition("/")[2])
        ]

    def remove_superseded(self, keep_releases: int = 1) -> None:
        """Delete data this instance wrote that the last ``keep_releases`` releases no longer use.

        This breaks readers of older releases, so retain every release that may still be read, and
        call it between jobs. Data from other runs is never deleted; ``unused_folders`` lists it.
        """
        owned_loads = {load.location: load for load in self._own_loads}
        for path in self.unused_folders(keep_releases):
            table_path, _, relative_path = path.rpartition(f"/{_LOADS}/")
            load_name, _, entry = relative_path.partition("/")
            if load := owned_loads.get(f"{table_path}/{_LOADS}/{load_name}"):
                load.remove(entry)

    def _latest(self) -> dict:
        # A stream adds a release per micro-batch, so list them once and then probe for newer ones.
        if not self._last_seen:
            names = (name for name in self._releases.names() if name.endswith(".json"))
            self._last_seen = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self._releases.has(_release_file_name(self._last_seen + 1)):
            self._last_seen += 1
        return self._release(self._last_seen)

    def _release(self, number: int) -> dict:
        if not number:
            return {"number": 0, "tables": {}, "progress": {}}
        return json.loads(self._releases.read_text(_release_file_name(number)))
