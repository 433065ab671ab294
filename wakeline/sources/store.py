"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A small versioned manifest then records which folders
make up each table, so an interrupted job leaves the tables unchanged and nothing is overwritten.
Plain ``<table>.parquet`` datasets in the store's folder can also be read as tables.
"""

import copy
import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.plans.blocks import Reader
from wakeline.plans.ranges import Spans
from wakeline.sources.file_ranges import prune_files, has_many_files, write_file_ranges
from wakeline.sources.folder import Folder, Location, RemovableFolder
from wakeline.sources.tables import Table

MANIFESTS = "manifests"
PATCH_COLUMNS = "cleared boolean, patch_no int"

# Merge factor for tiered compaction: this many folders in one tier become one in the next. After a
# million commits, a stream reads fewer than 100 folders and has rewritten each row at most 4 times.
MERGE_EVERY = 16
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


@dataclass(frozen=True)
class Layout:
    """A table's base and patch folders, oldest first. Patch rows replace earlier rows by key."""

    schema: str
    key: Sequence[str]
    base: Sequence[str] = ()
    patches: Sequence[str] = ()
    appends: int = 0
    upserts: int = 0
    order: Sequence[str] = ()

    @classmethod
    def of(cls, table: Table, base: Sequence[str]) -> "Layout":
        """Create a table's layout from the given base folders."""
        return cls(table.schema, table.key, base, order=table.order)

    @property
    def folders(self) -> list[str]:
        """All base and patch folders; empty if the table does not exist."""
        return [*self.base, *self.patches]


class Store:
    """A snapshot of the tables when the store was opened, plus this instance's own writes.

    Supports many readers but one writer at a time; a writer with a stale snapshot fails to commit.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.version = _find_latest_version(self.folder)
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(self.folder.read_text(_manifest_name(self.version)))
        self._layouts = {
            name: Layout(**fields) for name, fields in manifest["tables"].items()
        }
        self._marks: dict[str, int] = manifest["marks"]
        self._written: list[RemovableFolder] | None = None

    @property
    def tables(self) -> dict[str, Table]:
        """The tables tracked in the manifest, keyed by name."""
        return {
            name: Table(name, layout.schema, tuple(layout.key), tuple(layout.order))
            for name, layout in self._layouts.items()
        }

    def in_session(self, spark: SparkSession) -> "Store":
        """Return a view of the same table state for reading through another session."""
        view = copy.copy(self)
        view.spark = spark
        return view

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(self._layout(table).folders)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. Filters on its key are pushed down to the Parquet scan."""
        return self._rows(table, self._require(table))

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables, returning them in the order given."""
        return [self.read(table) for table in tables]

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if it does not exist yet."""
        return self._rows(table, self._layout(table))

    def reader(self, table: Table) -> Reader:
        """Return a reader that works like ``read_or_empty`` but prunes files outside given spans.

        The caller must still filter by those spans, since rows outside them may be stale.
        """
        return partial(self._rows_around, table, self._layout(table))

    def mark(self, name: str, default: int | None = None) -> int | None:
        """Return an integer marker committed with the tables, such as a stream's progress."""
        return self._marks.get(name, default)

    def fingerprint(self, *tables: Table, settings: object = None) -> int:
        """Hash the tables' folder lists and the settings, to detect stale derived tables."""
        folders = [self._layout(table).folders for table in tables]
        return int(
            hashlib.sha256(json.dumps([folders, settings]).encode()).hexdigest()[:15],
            16,
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the enclosed changes atomically. Reads in the transaction see its own writes.

        Threads started inside the transaction may write concurrently, each to a different table.
        """
        if self._written is not None:
            yield
            return
        committed_state, self._written = (dict(self._layouts), dict(self._marks)), []
        try:
            yield
        except BaseException:
            for folder in self._written:
                folder.discard()
            raise
        else:
            if committed_state != (self._layouts, self._marks):
                self._publish()
                committed_state = (self._layouts, self._marks)
        finally:
            (self._layouts, self._marks), self._written = committed_state, None

    def set_mark(self, name: str, value: int) -> None:
        """Set a marker. A marker named after a table is cleared when that table is replaced."""
        with self.transaction():
            self._marks[name] = value

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with these rows, and return them as stored."""
        with self.transaction():
            new_folder = self._write(table, _cast_to_schema(rows, table))
            self._layouts[table.name] = Layout.of(table, [new_folder])
            self._marks.pop(table.name, None)
        return self._scan([new_folder], table.schema)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Their keys must not already be in the table."""
        layout = self._layout(table)
        if layout.patches:
            return self.upsert(table, rows)
        with self.transaction():
            new_folder = self._write(table, _cast_to_schema(rows, table))
            base = [*layout.base, new_folder]
            append_count = layout.appends + 1
            if num_to_compact := _num_folders_to_compact(append_count):
                base[-num_to_compact:] = [
                    self._write(table, self._scan(base[-num_to_compact:], table.schema))
                ]
            self._layouts[table.name] = replace(layout, base=base, appends=append_count)
        return self._scan([new_folder], table.schema)

    def upsert(
        self, table: Table, rows: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same key, and return them as stored.

        Existing rows for keys in ``clear`` are deleted even if no new row replaces them. Only the
        changes are written; they are merged on read until the table is compacted.
        """
        if not table.key:
            raise ValueError(f"Table '{table.name}' has no key to replace rows by.")
        layout = self._layout(table)
        patch_df = _cast_to_schema(rows, table).withColumn("cleared", lit(False))
        if clear is not None and layout.folders:
            tombstones_df = clear.select(*table.key, lit(True).alias("cleared"))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        with self.transaction():
            new_folder = self._write(
                table, patch_df.withColumn("patch_no", lit(layout.upserts))
            )
            patches = [*layout.patches, new_folder]
            upsert_count = layout.upserts + 1
            if num_to_compact := _num_folders_to_compact(upsert_count):
                patches[-num_to_compact:] = [
                    self._write(
                        table, self._newest_patches(table, patches[-num_to_compact:])
                    )
                ]
            self._layouts[table.name] = replace(
                layout, patches=patches, upserts=upsert_count
            )
        return _drop_tombstones(self._newest_patches(table, [new_folder]), table)

    def compact(self, table: Table) -> None:
        """Rewrite a table as one folder, sorted by its order or key to improve data skipping."""
        df = self.read(table)
        sort_cols = table.order or table.key
        self.replace(table, df.orderBy(*sort_cols) if sort_cols else df)

    def branch_from(self, source: "Store", *tables: Table) -> None:
        """Shallow-clone tables from another store. Files are shared; later changes are isolated.

        Tables that already exist in this store are skipped.
        """
        with self.transaction():
            for table in tables:
                if not self.has(table):
                    layout = source._require(table)
                    self._layouts[table.name] = replace(
                        layout,
                        base=list(map(source.folder.path, layout.base)),
                        patches=list(map(source.folder.path, layout.patches)),
                    )

    def _layout(self, table: Table) -> Layout:
        if table.name in self._layouts:
            return self._layouts[table.name]
        dataset_name = f"{table.name}.parquet"
        return Layout.of(
            table, [dataset_name] if self.folder.exists(dataset_name) else []
        )

    def _require(self, table: Table) -> Layout:
        layout = self._layout(table)
        if not layout.folders:
            raise MissingTableError(
                f"No table '{table.name}' in {self.folder.uri}. Load a recording into it first."
            )
        return layout

    def _rows(self, table: Table, layout: Layout) -> DataFrame:
        if not layout.patches:
            return self._scan(layout.base, table.schema)
        upserted_df = _drop_tombstones(
            self._newest_patches(table, layout.patches), table
        )
        if not layout.base:
            return upserted_df
        base_df, patch_df = (
            self._scan(names, table.schema) for names in (layout.base, layout.patches)
        )
        return upserted_df.unionByName(
            base_df.join(patch_df, list(table.key), "left_anti")
        )

    def _rows_around(self, table: Table, layout: Layout, spans: Spans) -> DataFrame:
        # A patch can change any non-key column, so a patched table is only pruned on key columns.
        prunable_cols = [
            name for name in table.order if name in table.key or not layout.patches
        ]
        spans = {name: spans[name] for name in prunable_cols if name in spans}
        base, patches = (
            [file for name in names for file in prune_files(self.folder, name, spans)]
            for names in (layout.base, layout.patches)
        )
        return self._rows(table, replace(layout, base=base, patches=patches))

    def _newest_patches(self, table: Table, names: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest patch that contains that key."""
        patch_df = self._scan(names, f"{table.schema}, {PATCH_COLUMNS}")
        if len(names) == 1:
            return patch_df
        max_patch_no = F.max("patch_no").over(Window.partitionBy(*table.key))
        return (
            patch_df.withColumn("newest", max_patch_no)
            .filter("patch_no = newest")
            .drop("newest")
        )

    def _scan(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, names))

    def _write(self, table: Table, rows: DataFrame) -> str:
        target = RemovableFolder(self.folder, f"tables/{table.name}")
        self._written.append(target)
        if table.order:
            rows.orderBy(*table.order).write.options(**SMALL_PAGE_OPTIONS).parquet(
                target.uri
            )
            if has_many_files(self.folder, target.name):
                sort_keys_df = self._scan([target.name], table.schema).select(
                    *table.order
                )
                write_file_ranges(self.folder, target.name, sort_keys_df)
        else:
            rows.write.parquet(target.uri)
        return target.name

    def _publish(self) -> None:
        tables = {name: asdict(layout) for name, layout in self._layouts.items()}
        manifest = json.dumps({"tables": tables, "marks": self._marks}, indent=1)
        self.folder.publish_text(_manifest_name(self.version + 1), manifest)
        self.version += 1


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:010d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Return the latest manifest version, or 0 if there is none.

    Versions are contiguous, so an exponential search finds it without listing every manifest.
    """

    def is_missing(version: int) -> bool:
        return not folder.exists(_manifest_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def _num_folders_to_compact(write_count: int) -> int:
    """Return how many of the latest folders to compact after this many writes (usually 0)."""
    full_tiers = 0
    while write_count % MERGE_EVERY == 0:
        full_tiers = full_tiers + 1
        write_count = write_count // MERGE_EVERY
    return 1 + full_tiers * (MERGE_EVERY - 1) if full_tiers else 0


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    return rows.selectExpr(
        *[f"CAST(`{name}` AS {dtype})" for name, dtype in table.types.items()]
    )


def _drop_tombstones(patch_df: DataFrame, table: Table) -> DataFrame:
    return patch_df.filter("NOT cleared").select(*table.columns)
