"""A Parquet store with atomic multi-table commits, for the output of load and streaming jobs.

Plain ``append`` and ``overwrite`` can leave partial results. Instead, every write goes to a new
directory, and a numbered manifest in ``_commits`` lists each table's directories. Writes are
invisible to readers until that manifest exists. Only one job may write at a time.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyvault.session import run_concurrently
from tallyvault.sources.folders import Location, make_unique_path

# Minimum number of recent directories to compact; the oldest must be no larger than the rest combined.
MERGE_FOLDERS = 8

# Tables with a lookup column are sorted by its hash bucket, in small Parquet pages for page skipping.
_BUCKETS = 4_096
_SHORT_PAGES = {"parquet.page.row.count.limit": 500}


def get_archive_name(table: str) -> str:
    """Return the archive name. Its finalized rows are read, but not rewritten, with the table."""
    return f"{table}_archive"


def get_quarantine_name(table: str) -> str:
    """Return the name of the quarantine table for an input's rejected rows."""
    return f"{table}_quarantine"


class Store:
    """A directory of committed tables and the progress counters of the jobs that write them."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or make_unique_path(spark, "store")).rstrip("/")
        self._commits = Location(spark, f"{self.path}/_commits")
        self._lock = threading.Lock()
        self._state = {"number": 0, "tables": {}, "progress": {}}
        if commits := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            self._state = json.loads((self._commits / max(commits)).read_text())

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._state["tables"]

    def progress(self, counter: str) -> int:
        """Return a counter's last committed value, or -1 if there is none."""
        return self._state["progress"].get(counter, -1)

    def keys(self, table: str) -> list[str]:
        """Return the table's upsert keys, or an empty list if it is append-only."""
        return self._state["tables"][table]["keys"]

    def size(self, table: str) -> int:
        """Return the total size of the table's directories in bytes."""
        return sum(self._state["tables"][table]["folders"].values())

    def folders(self, table: str) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [
            f"{self.path}/{folder}"
            for folder in self._state["tables"][table]["folders"]
        ]

    def read(
        self, table: str, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the table's latest committed snapshot, which later commits don't affect.

        ``matching`` filters the table with a semi join on all of its columns. For an upserted
        table these must be key columns. If they include the table's lookup column, Parquet pages
        that cannot contain a match are skipped. Callers that join on those columns anyway can
        pass ``exact=False``: pages are still skipped, but unmatched rows may be returned.
        """
        df = self.read_unarchived(table, matching, exact)
        archive = get_archive_name(table)
        return (
            df.unionByName(self.read(archive, matching, exact))
            if self.has(archive)
            else df
        )

    def read_unarchived(
        self, table: str, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Read the table like ``read``, excluding archived rows."""
        return self._rows(self._state["tables"][table], matching, exact)

    def _rows(
        self, metadata: dict, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.schema(StructType([*schema]).add("_bucket", "integer"))
        folders = [f"{self.path}/{folder}" for folder in metadata["folders"]]

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            if folders and metadata["lookup"] in matching.columns:
                buckets = matching.agg(
                    F.collect_set(_compute_lookup_bucket(metadata))
                ).first()[0]
                df = df.filter(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
            return df.join(matching, matching.columns, "left_semi") if exact else df

        if not metadata["keys"] or len(folders) == 1:
            return filter_matching(reader.parquet(*folders)).select(schema.names)
        versioned_dfs = [
            reader.parquet(folder).withColumn("_version", F.lit(version))
            for version, folder in enumerate(folders)
        ]
        dedup_window = Window.partitionBy(*metadata["keys"]).orderBy(F.desc("_version"))
        return (
            filter_matching(reduce(DataFrame.unionByName, versioned_dfs))
            .withColumn("_age", F.row_number().over(dedup_window))
            .filter(F.col("_age") == 1)
            .select(schema.names)
        )

    def unseen(self, rows: DataFrame, table: str, key: str) -> DataFrame:
        """Return the rows whose ``key`` is not in the table, or all rows if it doesn't exist."""
        if not self.has(table):
            return rows
        lookup_keys = (
            rows.select(key) if self._state["tables"][table]["lookup"] == key else None
        )
        return rows.join(self.read(table, lookup_keys), key, "left_anti")

    @contextmanager
    def commit(self) -> Iterator["Change"]:
        """Atomically commit the block's writes and progress, unless the block raises."""
        change = Change(self)
        yield change
        with self._lock:
            state = {
                "number": self._state["number"] + 1,
                "tables": self._state["tables"] | change.tables,
                "progress": self._state["progress"] | change.progress,
            }
            (self._commits / f"{state['number']:012d}.json").create_text(
                json.dumps(state)
            )
            self._state = state

    def unused_folders(self, *tables: str) -> list[str]:
        """List directories from superseded versions and aborted writes, for a retention job.

        The store never deletes them itself, because a reader may still be using them. Defaults
        to all tables if ``tables`` is empty.
        """
        return [
            path
            for table in tables or self._state["tables"]
            for name in Location(self.spark, f"{self.path}/{table}").names()
            if (path := f"{self.path}/{table}/{name}") not in self.folders(table)
        ]


class Change:
    """The pending writes of one commit. Each write returns its rows, read back from storage.

    A ``lookup`` column set at table creation is retained for data skipping in ``Store.read``.
    """

    def __init__(self, store: Store):
        self.store = store
        self.tables: dict[str, dict] = {}
        self.progress: dict[str, int] = {}

    def create(
        self, table: str, columns: str | StructType, lookup: str | None = None
    ) -> None:
        """Create an empty table from a DDL string (``name type, ...``) or a ``StructType``."""
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        metadata = {
            "schema": schema.jsonValue(),
            "keys": [],
            "lookup": lookup,
            "folders": {},
        }
        self.tables[table] = metadata

    def replace(
        self, table: str, rows: DataFrame, lookup: str | None = None
    ) -> DataFrame:
        """Overwrite the table with the given rows."""
        self.create(table, rows.schema, lookup)
        return self.add_folder(table, rows)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        written_df = self.add_folder(table, rows)
        self._merge_newest(table)
        return written_df

    def append_all(self, tables: dict[str, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        run_concurrently(
            self.store.spark, [partial(self.append, *item) for item in tables.items()]
        )

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert or replace rows by ``keys``. The input must be unique on those keys."""
        written_df = self.add_folder(table, rows)
        self.tables[table]["keys"] = list(keys)
        self._merge_newest(table)
        return written_df

    def add_folder(self, table: str, rows: DataFrame, **options) -> DataFrame:
        """Append rows without compaction. ``options`` are passed to the Parquet writer."""
        if table not in self.tables and not self.store.has(table):
            self.create(table, rows.schema)
        metadata = self.tables.get(table) or self.store._state["tables"][table]
        folder = f"{table}/{uuid.uuid4().hex}"
        schema = rows.schema
        location = Location(self.store.spark, f"{self.store.path}/{folder}")
        if metadata["lookup"]:
            bucketed_df = rows.withColumn("_bucket", _compute_lookup_bucket(metadata))
            rows = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket"
            )
            options |= _SHORT_PAGES
        rows.write.options(**options).parquet(location.path)
        folders = metadata["folders"] | {folder: location.size()}
        self.tables[table] = metadata | {
            "schema": schema.jsonValue(),
            "folders": folders,
        }
        return self.store.spark.read.schema(schema).parquet(location.path)

    def _merge_newest(self, table: str) -> None:
        """Compact from the oldest directory that is no larger than all newer ones combined.

        Requires at least ``MERGE_FOLDERS`` directories to compact. The directory count grows
        logarithmically with table size, and a large directory is rewritten only after an equal
        amount of new data has been written.
        """
        metadata = self.tables[table]
        folders = list(metadata["folders"].items())
        sizes = list(metadata["folders"].values())
        for start in range(len(folders) - MERGE_FOLDERS + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self.tables[table] = metadata | {"folders": dict(folders[:start])}
                self.add_folder(
                    table,
                    self.store._rows(metadata | {"folders": dict(folders[start:])}),
                )
                return


def _compute_lookup_bucket(metadata: dict) -> Column:
    """Return the lookup column's bucket. Hashes are type-dependent, so cast to the stored type."""
    field = StructType.fromJson(metadata["schema"])[metadata["lookup"]]
    return F.pmod(F.hash(F.col(field.name).cast(field.dataType)), F.lit(_BUCKETS))
