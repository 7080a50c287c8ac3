"""A versioned table store that publishes multiple tables atomically.

Every write goes to a new directory, `<root>/<table>/<id>`. A numbered manifest in `<root>/_releases`
then lists each table's directories, and readers use the highest-numbered manifest. Tables are never
modified in place, so a job can safely fail at any point and queries on earlier releases keep working.

Clients without this library run `<root>/_views/spark.sql` or `duckdb.sql`, which define a view of each
table as of the latest release.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from caretrail.operators.keys import KeySet, split_by_buckets
from caretrail.operators.skew import (
    are_keys_broadcastable,
    hint_build_side,
    get_input_bytes,
)
from caretrail.session import map_concurrently, run_concurrently
from caretrail.sources.files import Location
from caretrail.sources.schemas import ENTITIES, SOURCE_TABLES
from caretrail.sources.scratch import scratch_path

# Number of equal-weight patches to compact into one. After n changes a table has O(log n)
# patches, and each changed row has been rewritten O(log n) times.
_COMPACTION_FACTOR = 6

# Patch files have two metadata columns: the release that wrote the row, and its change type. An upsert
# or delete supersedes all earlier rows with the same key; an upsert or insert adds a row to the table.
_RELEASE, _EFFECT = "_release", "_effect"

# ID lookups use Parquet Bloom filters. A lookup reads entire row groups, so row groups are kept
# small: about a hundred per table, subject to these minimum and maximum row counts.
_ROW_GROUP_SIZE_BOUNDS = (2**11, 2**18)
_INPUT_BYTES_PER_GROUP_ROW = 2000
_LOOKUP_COLUMNS = {entity.key for entity in ENTITIES}

# Engine-specific SQL for scanning a directory of Parquet files.
_SCAN_SQL_BY_ENGINE: dict[str, Callable[[str], str]] = {
    "spark": lambda folder: "parquet.`{}`".format(folder.replace("`", "``")),
    "duckdb": lambda folder: "read_parquet('{}/*.parquet')".format(
        folder.removeprefix("file:").replace("'", "''")
    ),
}


@dataclass(frozen=True)
class Patch:
    """A directory of change records. `weight` is the number of original patches compacted into it."""

    folder: str
    weight: int = 1


@dataclass(frozen=True)
class TableFiles:
    """A table snapshot: a base directory and any patches, which share the merge key `key`.

    `rows` is the row count, if the job that wrote the snapshot computed it.
    """

    schema: str
    base: str
    patches: tuple[Patch, ...] = ()
    key: str | None = None
    rows: int | None = None

    @classmethod
    def from_json(cls, value: Mapping[str, Any]) -> TableFiles:
        return cls(
            **{**value, "patches": tuple(Patch(**patch) for patch in value["patches"])}
        )

    @property
    def folders(self) -> list[str]:
        return [self.base, *(patch.folder for patch in self.patches)]

    @property
    def patch_schema(self) -> str:
        return f"{self.schema}, {_RELEASE} int, {_EFFECT} string"

    def as_sql(self, scan: Callable[[str], str]) -> str:
        """Build a standard SQL query for this snapshot. `scan` returns the SQL that reads a directory."""
        if not self.patches:
            return f"SELECT * FROM {scan(self.base)}"
        columns = ", ".join(StructType.fromDDL(self.schema).names)
        changes_sql = " UNION ALL ".join(
            f"SELECT * FROM {scan(patch.folder)}" for patch in self.patches
        )
        is_superseded = f"c.{self.key} = r.{self.key} AND c.{_EFFECT} <> 'insert' AND c.{_RELEASE} > r.{_RELEASE}"
        rows_sql = (
            f"SELECT {columns}, 0 AS {_RELEASE} FROM {scan(self.base)}"
            f" UNION ALL SELECT {columns}, {_RELEASE} FROM changes WHERE {_EFFECT} <> 'delete'"
        )
        where_clause = (
            f" WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE {is_superseded})"
            if self.key
            else ""
        )
        return f"WITH changes AS ({changes_sql}) SELECT {columns} FROM ({rows_sql}) r{where_clause}"


class Store(Mapping[str, DataFrame]):
    """A mapping of tables pinned to one release: the latest when opened, or the last this instance published.

    The store assumes a single writer. Publishing fails if another job has published in the meantime.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, str(root))
        releases = (self.root / "_releases").names()
        manifest = (
            (self.root / "_releases" / releases[-1]).read_json() if releases else {}
        )
        self.release: int = manifest.get("release", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: TableFiles.from_json(files)
            for name, files in manifest.get("tables", {}).items()
        }
        # Data directories are immutable, so file listings and row counts can be cached.
        self._scan = lru_cache(maxsize=64)(self._read_files)
        self._has_few_changes = lru_cache(maxsize=64)(
            lambda files: are_keys_broadcastable(self._changes(files, files.patches))
        )
        self._made: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in scratch space."""
        return cls(spark, scratch_path(spark))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self._tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a published table's base and patch directories."""
        return [(self.root / folder).path for folder in self._tables[name].folders]

    def unused_folders(self) -> list[str]:
        """List directories this release doesn't reference. They can be deleted once no job is reading or writing."""
        referenced = {
            folder for files in self._tables.values() for folder in files.folders
        }
        tables = (name for name in self.root.names() if not name.startswith("_"))
        existing = (
            f"{table}/{version}"
            for table in tables
            for version in (self.root / table).names()
        )
        return [
            (self.root / folder).path for folder in existing if folder not in referenced
        ]

    def discard_superseded(self) -> list[str]:
        """Delete the `unused_folders` written by this instance and return the remaining ones."""
        for folder in self._made.intersection(self.unused_folders()):
            Location(self.spark, folder).remove()
        return self.unused_folders()

    def read(self, files: TableFiles, keys: KeySet | None = None) -> DataFrame:
        """Read a staged or published snapshot, optionally filtered to `keys`.

        Filtering here rather than afterwards keeps non-matching rows out of the join with the patches.
        """
        base_df = self._scan((files.base,), files.schema)
        if not files.patches:
            return keys.pick(base_df) if keys else base_df
        changes_df = self._changes(files, files.patches)
        may_broadcast = not files.key or self._has_few_changes(files)
        if keys or may_broadcast:
            return _apply_changes(changes_df, files.key, may_broadcast, base_df, keys)
        affected_df, unaffected_df = split_by_buckets(base_df, changes_df, files.key)
        return unaffected_df.unionByName(
            _apply_changes(changes_df, files.key, may_broadcast, affected_df)
        )

    def find(self, name: str, keys: KeySet) -> DataFrame:
        """Return the rows of a published table that match `keys`."""
        return self.read(self._tables[name], keys)

    def count(self, name: str) -> int:
        """Return a published table's row count, scanning only if the manifest doesn't record it."""
        row_count = self._tables[name].rows
        return self[name].count() if row_count is None else row_count

    def read_patch(self, files: TableFiles) -> DataFrame:
        """Return the rows inserted or upserted by the latest patch."""
        changes_df = self._changes(files, files.patches[-1:])
        return changes_df.where(col(_EFFECT) != "delete").drop(_RELEASE, _EFFECT)

    def write(self, name: str, df: DataFrame) -> TableFiles:
        """Stage a full table. It isn't visible to readers until it is published."""
        return TableFiles(df.schema.toNullable().toDDL(), self._save(name, df))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def patch(
        self, name: str, key: str, df: DataFrame, deleting: DataFrame | None = None
    ) -> TableFiles:
        """Stage an incremental change to a published table, at a cost proportional to the change size.

        By default, upsert `df`, which must be unique on `key`. If `deleting` is given, delete the
        existing rows matching its keys, which must be distinct, and insert `df`.
        Columns that aren't in the table schema are dropped.
        """
        files = self._tables[name]
        if files.key not in (None, key):
            raise ValueError(f"{name} is patched by {files.key}, not by {key}")
        return self._add_patch(
            name,
            replace(files, key=key),
            _to_changelog(df, key, deleting, self.release + 1),
        )

    def replace_rows(self, name: str, keys: KeySet, df: DataFrame) -> TableFiles:
        """Stage a `patch` that replaces the rows matching `keys` with `df`, and record the new row count."""
        files = self.patch(name, keys.column, df, deleting=keys.values)
        inserted = self.read_patch(files).select(lit(1).alias("n"))
        deleted = self.find(name, keys).select(lit(-1))
        return replace(
            files,
            rows=self.count(name)
            + (inserted.union(deleted).agg(F.sum("n")).first()[0] or 0),
        )

    def append(self, name: str, df: DataFrame) -> TableFiles:
        """Stage an append to a published table."""
        return self._add_patch(
            name,
            self._tables[name],
            _with_change_metadata(df, "insert", self.release + 1),
        )

    def gather(
        self, *steps: Callable[[], Mapping[str, TableFiles]]
    ) -> dict[str, TableFiles]:
        """Run `steps` concurrently and return all the tables they stage."""
        return {
            name: files
            for staged in run_concurrently(self.spark, *steps)
            for name, files in staged.items()
        }

    def publish(self, tables: Mapping[str, TableFiles], **notes: Any) -> None:
        """Atomically commit the given snapshots and notes as a new release, leaving all others unchanged."""
        release, tables, notes = (
            self.release + 1,
            {**self._tables, **tables},
            {**self.notes, **notes},
        )
        (self.root / "_releases" / f"{release:010d}.json").create_json(
            {
                "release": release,
                "notes": notes,
                "tables": {name: asdict(files) for name, files in tables.items()},
            }
        )
        self.release, self._tables, self.notes = release, tables, notes
        root = self.root.absolute()
        for engine, scan in _SCAN_SQL_BY_ENGINE.items():
            queries = {
                name: files.as_sql(lambda folder: scan(f"{root}/{folder}"))
                for name, files in tables.items()
            }
            script = "".join(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql};\n"
                for name, sql in queries.items()
            )
            self.views(engine).update(script.encode())

    def views(self, engine: str) -> Location:
        """Return the location of the view DDL script (one statement per line) for `spark` or `duckdb`."""
        return self.root / "_views" / f"{engine}.sql"

    def compact(self) -> None:
        """Fully rewrite and publish all patched tables, so reads no longer require a join."""
        compacted = self.write_all(
            {name: self[name] for name, files in self._tables.items() if files.patches}
        )
        self.publish(
            {
                name: replace(files, rows=self._tables[name].rows)
                for name, files in compacted.items()
            }
        )

    def sql(self, statement: str, **parameters: Any) -> DataFrame:
        """Run Spark SQL against the published tables, binding `:name` placeholders to `parameters`.

        The session's existing temporary views are restored once the statement has been analysed.
        """
        temp_views = {
            row.viewName
            for row in self.spark.sql("SHOW VIEWS").collect()
            if row.isTemporary
        }
        shadowed_views = {
            name: self.spark.table(name) for name in self if name in temp_views
        }
        try:
            for name, df in self.items():
                # The projection makes the view read-only: Spark allows INSERT into a view over a bare scan.
                df.select(*df.columns).createOrReplaceTempView(name)
            return self.spark.sql(statement, args=parameters)
        finally:
            for name in self:
                self.spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)

    def _changes(self, files: TableFiles, patches: Sequence[Patch]) -> DataFrame:
        return self._scan(tuple(patch.folder for patch in patches), files.patch_schema)

    def _add_patch(
        self, name: str, files: TableFiles, changes_df: DataFrame
    ) -> TableFiles:
        patches = files.patches
        while (
            len(patches) >= _COMPACTION_FACTOR
            and patches[-_COMPACTION_FACTOR].weight == patches[-1].weight
        ):
            folder = self._save(
                name,
                _compact_changes(
                    self._changes(files, patches[-_COMPACTION_FACTOR:]),
                    files.key,
                    self.release,
                ),
            )
            patches = (
                *patches[:-_COMPACTION_FACTOR],
                Patch(folder, _COMPACTION_FACTOR * patches[-1].weight),
            )
        folder = self._save(name, changes_df.to(StructType.fromDDL(files.patch_schema)))
        return replace(files, patches=(*patches, Patch(folder)))

    def _save(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{self.release + 1}-{uuid.uuid4().hex[:12]}"
        min_rows, max_rows = _ROW_GROUP_SIZE_BOUNDS
        rows_per_group = min(
            max(get_input_bytes(df) // _INPUT_BYTES_PER_GROUP_ROW, min_rows), max_rows
        )
        # Bloom filter sizes round up to a power of two, so use a power-of-two row count to avoid wasting space.
        rows_per_group = 2 ** (rows_per_group.bit_length() - 1)
        options = {
            "compression": "zstd",
            "parquet.block.row.count.limit": rows_per_group,
        }
        # Only source tables are also looked up by foreign key.
        id_columns = [column for column in df.columns if column in _LOOKUP_COLUMNS]
        for column in id_columns if name in SOURCE_TABLES else id_columns[:1]:
            settings = {"enabled": True, "expected.ndv": rows_per_group, "fpp": 0.00001}
            options |= {
                f"parquet.bloom.filter.{setting}#{column}": value
                for setting, value in settings.items()
            }
        path = (self.root / folder).path
        self._made.add(path)
        df.write.options(**options).parquet(path)
        return folder

    def _read_files(self, folders: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *((self.root / folder).path for folder in folders)
        )


def _with_change_metadata(df: DataFrame, change_type: str, release: int) -> DataFrame:
    return df.withColumns({_RELEASE: lit(release), _EFFECT: lit(change_type)})


def _to_changelog(
    df: DataFrame, key: str, deleting: DataFrame | None, release: int
) -> DataFrame:
    if deleting is None:
        return _with_change_metadata(df, "upsert", release)
    deletes_df = _with_change_metadata(deleting.select(key), "delete", release)
    return _with_change_metadata(df, "insert", release).unionByName(
        deletes_df, allowMissingColumns=True
    )


def _compact_changes(changes_df: DataFrame, key: str | None, release: int) -> DataFrame:
    """Compact changes into an equivalent single-release changelog. Unkeyed changes are returned as is."""
    if key is None:
        return changes_df
    delete_keys = changes_df.where(col(_EFFECT) != "insert").select(key).distinct()
    return _to_changelog(
        _apply_changes(changes_df, key, are_keys_broadcastable(changes_df)),
        key,
        delete_keys,
        release,
    )


def _apply_changes(
    changes_df: DataFrame,
    key: str | None,
    may_broadcast: bool,
    base_df: DataFrame | None = None,
    keys: KeySet | None = None,
) -> DataFrame:
    """Merge changes into the base, dropping superseded rows. Set `may_broadcast` only for small changelogs."""
    merged_df = changes_df.where(col(_EFFECT) != "delete")
    if base_df is not None:
        merged_df = _with_change_metadata(base_df, "insert", 0).unionByName(merged_df)
    if keys:
        merged_df = keys.pick(merged_df)
    if key is not None:
        superseding_df = changes_df.where(col(_EFFECT) != "insert")
        if keys and keys.column == key and keys.listed is not None:
            superseding_df = keys.pick(superseding_df)
            may_broadcast = True
        tombstones = superseding_df.select(
            col(key).alias("_key"), col(_RELEASE).alias("_voided_in")
        )
        is_superseded = (col(key) == col("_key")) & (col(_RELEASE) < col("_voided_in"))
        # Neither side is aggregated, so adaptive query execution can split skewed partitions.
        merged_df = merged_df.join(
            hint_build_side(tombstones, may_broadcast=may_broadcast),
            is_superseded,
            "left_anti",
        )
    return merged_df.drop(_RELEASE, _EFFECT)
