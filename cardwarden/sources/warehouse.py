"""Parquet tables with atomic commits.

Spark's Parquet writer is not transactional, so every write goes to a new directory, a *part*, and a versioned
manifest lists the parts that make up each table. A job that fails before committing its manifest leaves the
tables unchanged, and no data is ever overwritten or deleted. When an update replaces only some files of a part,
each remaining file is tracked as its own part. Concurrent writers in separate processes require a file system
with atomic directory renames, such as HDFS.
"""

import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwarden.runtime import run_concurrently
from cardwarden.sources.files import Files

Transform = Callable[[DataFrame], DataFrame]

_INITIAL_PART = ""


class ConcurrentWriteError(RuntimeError):
    """A concurrent job modified data that this transaction read. Nothing was committed, so it is safe to retry."""


class Warehouse:
    """A collection of transactional Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.absolute(root)
        self._last_seen = 0

    def ensure_table(
        self, name: str, schema: StructType, initial_data: str | None = None
    ) -> None:
        """Create the table if it does not exist, or add any missing columns.

        A new table is initialized with the Parquet data at ``initial_data``, which is read in place and never
        modified.
        """
        with self.transaction() as txn:
            txn.ensure_table(name, schema, initial_data)

    def has_table(self, name: str) -> bool:
        return Transaction(self).has_table(name)

    def unused_parts(
        self, name: str, older_than: timedelta = timedelta(days=7)
    ) -> list[str]:
        """List unreferenced part directories written at least ``older_than`` ago, for a retention job to delete.

        A reader that started before a part was replaced still needs it, so wait between listing and deleting.
        """
        table_dir = f"{self.root}/tables/{name}"
        cutoff = time.time() - older_than.total_seconds()
        mtimes = self.files.modification_times(table_dir)
        referenced = {
            _folder_name(part) or part for part in Transaction(self).parts(name)
        }
        return [
            f"{table_dir}/{part}"
            for part, mtime in mtimes.items()
            if part not in referenced and mtime <= cutoff
        ]

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of the table. Later commits don't affect the returned DataFrame."""
        return Transaction(self).read(name)

    def append_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` by column name and return them as written. Raise ``ValueError`` on unknown columns."""
        with self.transaction() as txn:
            if txn.has_table(name) and (
                unknown_columns := set(rows.columns) - set(txn.schema(name).names)
            ):
                raise ValueError(
                    f"The table {name!r} has no columns {sorted(unknown_columns)}"
                )
            return txn.append(name, rows)

    def compact(
        self,
        name: str,
        transform: Transform = lambda rows: rows,
        smaller_than: float = 32 << 20,
    ) -> None:
        """Merge the parts under ``smaller_than`` bytes into one. Streams add one part per micro-batch."""
        with self.transaction() as txn:
            small_parts = [
                part
                for part, path in txn.parts(name).items()
                if self.files.size(path) < smaller_than
            ]
            if len(small_parts) > 1:
                txn.rewrite(name, small_parts, transform)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a multi-table transaction that commits atomically when the block exits without an error."""
        txn = Transaction(self)
        yield txn
        while txn.edits:
            version, manifest = self.latest_manifest()
            for edit in txn.edits:
                edit(manifest)
            if self._publish(version + 1, manifest):
                break

    def latest_manifest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, using exponential search to avoid listing every version."""
        version, step = self._last_seen, 1
        if not self.files.exists(self._manifest_path(max(version, 1))):
            # The warehouse is new, or a retention job has removed its oldest versions.
            dir_names = self.files.modification_times(f"{self.root}/versions")
            version = max(
                (int(name) for name in dir_names if name.isdigit()), default=0
            )
        while step:
            if self.files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        if version == 0:
            return 0, {"tables": {}, "batches": {}}
        return version, self.files.read_json(self._manifest_path(version))

    def _manifest_path(self, version: int | str) -> str:
        return f"{self.root}/versions/{version}/manifest.json"

    def _publish(self, version: int, manifest: dict) -> bool:
        """Try to commit ``version``. A rename can't overwrite a directory, so only one writer succeeds."""
        draft_id = f"draft-{uuid.uuid4().hex}"
        self.files.write_json(
            self._manifest_path(draft_id), {**manifest, "writer": draft_id}
        )
        self.files.rename(
            f"{self.root}/versions/{draft_id}", f"{self.root}/versions/{version}"
        )
        return self.files.read_json(self._manifest_path(version))["writer"] == draft_id


class Transaction:
    """Stages edits for the next manifest. Reads see the snapshot taken at its start, plus its own updates."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        manifest = warehouse.latest_manifest()[1]
        self._tables = manifest["tables"]
        self._batches = manifest["batches"]
        self.edits: list[Callable[[dict], None]] = []

    def ensure_table(
        self, name: str, schema: StructType, initial_data: str | None = None
    ) -> None:
        def update_manifest(manifest: dict) -> None:
            parts = {_INITIAL_PART: initial_data} if initial_data else {}
            table = manifest["tables"].setdefault(
                name, {"fields": [], "parts": parts, "appends": 0}
            )
            existing_columns = {field["name"].lower() for field in table["fields"]}
            table["fields"] += [
                f.jsonValue()
                for f in schema.toNullable()
                if f.name.lower() not in existing_columns
            ]

        if name not in self._tables or not set(schema.names) <= set(
            self.schema(name).names
        ):
            update_manifest({"tables": self._tables})
            self.edits.append(update_manifest)

    def has_table(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name))

    def read(self, name: str) -> DataFrame:
        return self._scan(name, list(self.parts(name).values()))

    def parts(self, name: str) -> dict[str, str]:
        """Return a mapping from each of the table's parts to its path."""
        return self._table(name)["parts"]

    def appends(self, name: str) -> int:
        """Return the number of appends committed to the table."""
        return self._tables[name]["appends"]

    def append(
        self, name: str, rows: DataFrame, *, exclusive: bool = False
    ) -> DataFrame:
        """Append by column name, creating the table if needed, and return the rows as written.

        Missing columns are null and extra columns are dropped. Set ``exclusive`` when the rows were checked
        against the table's keys: the transaction then fails if another job has appended concurrently.
        """
        if name not in self._tables:
            self.ensure_table(name, rows.schema)
        part, path = self._write(name, rows)

        def update_manifest(manifest: dict) -> None:
            table = manifest["tables"][name]
            if exclusive and table["appends"] != self._tables[name]["appends"]:
                raise ConcurrentWriteError(f"Another job added rows to {name!r}")
            table["parts"][part] = path
            table["appends"] += 1

        self.edits.append(update_manifest)
        return self._scan(name, [path])

    def append_all(
        self, rows_by_table: Mapping[str, DataFrame], exclusive: str | None = None
    ) -> dict[str, DataFrame]:
        """Append to several tables concurrently. ``exclusive`` names the table whose keys were checked."""

        def append(name: str) -> DataFrame:
            return self.append(name, rows_by_table[name], exclusive=name == exclusive)

        return dict(
            zip(
                rows_by_table,
                run_concurrently(self._warehouse.spark, append, rows_by_table),
            )
        )

    def update(
        self, name: str, transform: Transform, affected: Transform | None = None
    ) -> None:
        """Apply ``transform`` to the files with rows matching the ``affected`` filter, or to all files by default."""
        parts = self.parts(name)
        if parts and not affected:
            self.rewrite(name, list(parts), transform)
        elif parts:
            uris = (
                affected(
                    self.read(name).selectExpr("*", "_metadata.file_path AS _file")
                )
                .select("_file")
                .distinct()
            )
            if files := {_normalize_path(uri) for (uri,) in uris.collect()}:
                self.rewrite(
                    name,
                    list({_get_part_for_file(file, parts) for file in files}),
                    transform,
                    files,
                )

    def rewrite(
        self,
        name: str,
        old_parts: list[str],
        transform: Transform,
        files: Collection[str] = (),
    ) -> None:
        """Rewrite ``old_parts``, or only the given ``files`` within them, applying ``transform`` to their rows.

        Parts appended concurrently are preserved.
        """
        df, retained = (
            self._scan(name, [self.parts(name)[old_part] for old_part in old_parts]),
            [],
        )
        if files:
            df, retained = self._scan(name, sorted(files)), sorted(
                set(map(_normalize_path, df.inputFiles())) - set(files)
            )
        part, path = self._write(name, transform(df))

        def update_manifest(manifest: dict) -> None:
            active_parts = manifest["tables"][name]["parts"]
            for old_part in old_parts:
                if active_parts.pop(old_part, None) is None:
                    raise ConcurrentWriteError(f"Another job updated {name!r}")
            active_parts |= {part: path, **{file: file for file in retained}}

        update_manifest({"tables": self._tables})
        self.edits.append(update_manifest)

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Record a micro-batch in this transaction. Return False if it has already been committed."""
        if self._batches.get(stream_id, -1) >= batch_id:
            return False
        self.edits.append(
            lambda manifest: manifest["batches"].update({stream_id: batch_id})
        )
        return True

    def _table(self, name: str) -> dict:
        if name not in self._tables:
            raise LookupError(f"No table {name!r} in {self._warehouse.root}")
        return self._tables[name]

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        spark = self._warehouse.spark
        schema = self.schema(name)
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else spark.range(0).select().to(schema).limit(0)
        )

    def _write(self, name: str, rows: DataFrame) -> tuple[str, str]:
        part = f"part-{uuid.uuid4().hex}"
        path = f"{self._warehouse.root}/tables/{name}/{part}"
        rows.to(self.schema(name)).write.parquet(path)
        return part, path


def _normalize_path(uri: str) -> str:
    """Normalize a URI reported by Spark to a canonical form that its readers also accept."""
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}://{host}{unquote(path)}"


def _folder_name(file: str) -> str:
    return PurePosixPath(file).parent.name


def _get_part_for_file(file: str, parts: Collection[str]) -> str:
    return next(
        (part for part in (file, _folder_name(file)) if part in parts), _INITIAL_PART
    )
