"""A file-based store of named Parquet tables with atomic overwrites.

Overwriting Parquet in place exposes partial data to readers and loses the old table if the job fails. Instead,
each write goes to a new folder, and a small JSON commit file pointing to it is then renamed into place::

    roll/_commit-00000002-<id>.json
    roll/data-<id>/part-*.parquet

Readers resolve the latest commit and never see uncommitted data. A table supports concurrent readers, but only
one writer at a time. The store never deletes files; ``Store.unused_folders`` lists candidates for cleanup.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonelevy.functions.text import literal, quoted
from zonelevy.session import new_scratch_path
from zonelevy.sources.layout import UNORDERED, Layout, drop_layout_columns

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a table or a folder; use letters, digits, '_', '-' and '.'."
        )
    return name


def _to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def serialize_schema(df: DataFrame) -> str:
    """Return a DataFrame's schema in the DDL format used in commit files."""
    return _to_ddl(df.schema)


class Store:
    """Manages tables under ``root`` on any file system Spark can write to. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def folder(self, name: str) -> "Store":
        """Return a separate store rooted at a subfolder of this one."""
        return Store(self.spark, f"{self.root}/{_validate_name(name)}")

    def names(self) -> list[str]:
        """List all names that have at least one commit."""
        return sorted({path.split("/")[-2] for path in self._find("*/_commit-*.json")})

    def latest(self, name: str) -> dict | None:
        """Return the latest commit metadata for ``name``, or ``None`` if it has no commits."""
        latest_path = self._newest_commit(name)
        if latest_path is None:
            return None
        stream = self._files.open(latest_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, name: str, **metadata) -> None:
        """Atomically commit metadata under ``name``. Table commits include ``schema`` and ``data``."""
        latest_path = self._newest_commit(name)
        commit_number = (
            1 if latest_path is None else int(latest_path.getName().split("-")[1]) + 1
        )
        path = f"{self.root}/{name}/_commit-{commit_number:08}-{uuid.uuid4().hex}.json"
        stream = self._files.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        if not self._files.rename(self._path(f"{path}.draft"), self._path(path)):
            raise OSError(f"Could not commit {path}.")

    def has(self, name: str) -> bool:
        """Return whether a table is committed and all of its data folders still exist."""
        metadata = self.latest(name) or {}
        return "data" in metadata and all(
            self.holds_path(folder) for folder in metadata["data"]
        )

    def holds_path(self, path: str) -> bool:
        """Return whether a file or folder exists under the root."""
        return self._files.exists(self._path(f"{self.root}/{path}"))

    def file_size(self, path: str) -> int:
        """Return the size in bytes of a file under the root. A folder's size excludes its contents."""
        return self._files.getFileStatus(self._path(f"{self.root}/{path}")).getLen()

    def new_folder(self, name: str) -> str:
        """Generate a unique path, relative to the root, for a table's next write."""
        return f"{_validate_name(name)}/data-{uuid.uuid4().hex}"

    def uri(self, path: str) -> str:
        """Return the full URI of a path under the root, for readers with a different working directory."""
        return self._files.makeQualified(self._path(f"{self.root}/{path}")).toString()

    def version(self, name: str) -> list[str]:
        """Return a version identifier that changes whenever the table's data may have changed."""
        return self.latest(name)["data"]

    def basis(self, name: str) -> object:
        """Return a table's input fingerprint, or ``None`` if none was recorded or the table does not exist."""
        return (self.latest(name) or {}).get("basis")

    def is_current(self, name: str, basis: object) -> bool:
        """Return whether a table exists and its input fingerprint matches ``basis``, so it needs no rebuild."""
        return self.basis(name) == basis and self.has(name)

    def read(self, name: str, with_layout: bool = False) -> DataFrame:
        """Read a table at its latest commit. Later writes do not affect the returned DataFrame."""
        metadata = self.latest(name) or {}
        if "data" not in metadata:
            raise FileNotFoundError(f"There is no table {name} in {self.root}.")
        df = self._scan(metadata["schema"], metadata["data"])
        return df if with_layout else drop_layout_columns(df)

    def read_each(self, column: str, table_names: Mapping[str, str]) -> DataFrame:
        """Union several tables, adding each table's key as ``column``. The inverse of ``write_each``."""
        dfs = (
            self.read(name).selectExpr(f"{literal(key)} AS {column}", "*")
            for key, name in table_names.items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.commit(name, schema=_to_ddl(StructType.fromDDL(schema)), data=[])

    def combine(self, name: str, source_tables: Sequence[str]) -> None:
        """Replace a table with a zero-copy union of the source tables' current data. Their schemas must match."""
        commits = [self.latest(source) for source in source_tables]
        self.commit(
            name,
            schema=commits[0]["schema"],
            data=[folder for commit in commits for folder in commit["data"]],
        )

    def write(
        self, name: str, df: DataFrame, basis: object = None, layout: Layout = UNORDERED
    ) -> DataFrame:
        """Overwrite a table and read it back. ``basis`` is the input fingerprint checked by ``is_current``."""
        schema, folder = self._save(name, df, layout)
        self.commit(name, schema=schema, data=[folder], basis=basis)
        return drop_layout_columns(self._scan(schema, [folder]))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table without rewriting it, and read back the appended rows."""
        schema, folder = self._save(name, df)
        metadata = self.latest(name) or {"schema": schema, "data": []}
        if _to_ddl(StructType.fromDDL(metadata["schema"])) != schema:
            raise ValueError(
                f"Cannot append {schema} to table {name}, which holds {metadata['schema']}."
            )
        self.commit(
            name,
            schema=schema,
            data=[*metadata["data"], folder],
            basis=metadata.get("basis"),
        )
        return self._scan(schema, [folder])

    def write_each(
        self,
        df: DataFrame,
        column: str,
        table_names: Mapping[str, str],
        basis: Mapping[str, object] | None = None,
        layout: Layout = UNORDERED,
    ) -> DataFrame:
        """Partition by ``column`` and overwrite one table per value in one pass. Values with no rows get empty tables.

        ``basis`` maps each value to its table's input fingerprint, which ``is_current`` checks.
        """
        base_folder = f"data-{uuid.uuid4().hex}"
        schema = _to_ddl(df.drop(column).schema)
        partition_folders = {
            value: f"{base_folder}/{column}={_validate_name(value)}"
            for value in table_names
        }
        layout.writer(df, column).save(f"{self.root}/{base_folder}")
        for value, folder in partition_folders.items():
            data_folders = [folder] if self.holds_path(folder) else []
            self.commit(
                table_names[value],
                schema=schema,
                data=data_folders,
                basis=basis and basis[value],
            )
        return self._scan(_to_ddl(df.schema), [base_folder]).selectExpr(
            *map(quoted, df.columns)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders from overwritten tables and from failed or in-progress writes."""
        used = {
            part
            for name in self.names()
            for path in self.latest(name).get("data", ())
            for part in path.split("/")
        }
        return sorted(
            path
            for path in self._find("{data-*,*/data-*}")
            if posixpath.basename(path) not in used
        )

    def _save(
        self, name: str, df: DataFrame, layout: Layout = UNORDERED
    ) -> tuple[str, str]:
        folder = self.new_folder(name)
        layout.writer(df).save(f"{self.root}/{folder}")
        return _to_ddl(df.schema), folder

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], StructType.fromDDL(schema)).limit(0)
        return self.spark.read.schema(StructType.fromDDL(schema)).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )

    def _newest_commit(self, name: str):
        commits = self._glob(f"{_validate_name(name)}/_commit-*.json")
        return commits[len(commits) - 1].getPath() if commits else None

    def _find(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._glob(pattern)]

    def _glob(self, pattern: str):
        """Return the Hadoop ``FileStatus`` of each matching path, sorted by name."""
        return self._files.globStatus(self._path(f"{self.root}/{pattern}")) or ()
