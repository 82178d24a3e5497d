"""Load and validate the input tables of an environment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonelevy.functions.text import literal
from zonelevy.functions.wkb import shape_from_wkb
from zonelevy.operators.keys import Keys
from zonelevy.session import run_concurrently
from zonelevy.sources.fabric import Fabric
from zonelevy.sources.layout import drop_layout_columns
from zonelevy.sources.schemas import INPUT_SCHEMAS, conform
from zonelevy.sources.store import Store

TYPED_FORMATS = ("parquet", "orc")
TEXT_FORMATS = ("json", "csv")
# An explicit null marker makes the CSV reader keep quoted empty strings, while missing values still become null.
STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": r"\N",
}

# A feed backlog is processed in micro-batches of about this size. Completed batches survive a stream restart.
BYTES_PER_BATCH = 64 * 2**30
# Shuffling a file below this size takes longer than processing it in a single task.
SMALL_FILE = 5 * 2**20
# Typical maximum row group size. A row group cannot be split across tasks.
ROW_GROUP = 128 * 2**20


class Inputs:
    """Input tables exposed as attributes, such as ``tables.parcels``, with schema validation on first access.

    Each table is read from the file or directory ``<folder>/<name>.parquet`` (or ``.orc``, ``.json``, ``.csv``), unless
    the folder is a ``Store`` that contains it. Tables from other sources, such as a catalog or a database, can be
    passed as DataFrames by name. ``geom`` may be well-known binary (WKB).

    Attributes expose only the declared columns. Use ``whole`` or ``as_stored`` to pass extra columns downstream.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **given: DataFrame
    ):
        self.spark = spark
        self.folder = folder and str(folder).rstrip("/")
        self._stored = dict(given)
        self._tables = {
            name: _conform_input(table, name)
            for name, table in given.items()
            if name in INPUT_SCHEMAS
        }

    @classmethod
    def of(cls, spark: SparkSession, inputs: "str | Inputs") -> "Inputs":
        """Create inputs from a folder path, or return an existing ``Inputs`` unchanged."""
        return inputs if isinstance(inputs, Inputs) else cls(spark, inputs)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(f"There is no input table named {name}.")
        if name not in self._tables:
            self.as_stored(name)
        return self._tables[name]

    def as_stored(self, name: str) -> DataFrame:
        """Return any table in the environment with its data columns unchanged. Declared schemas are still validated."""
        if name not in self._stored:
            table = self._open(name)
            if name in INPUT_SCHEMAS:
                self._tables[name] = _conform_input(table, name)
            self._stored[name] = table
        return drop_layout_columns(self._stored[name])

    def whole(self, name: str) -> DataFrame:
        """Return an input table conformed to its declared schema, with any extra columns at the end."""
        return _conform_input(self.as_stored(name), name, keep_others=True)

    @property
    def fabric(self) -> Fabric:
        """The parcels as a ``Fabric``, for jobs that need only a subset of the geometries."""
        self.as_stored("parcels")
        return Fabric(
            _conform_input(self._stored["parcels"], "parcels", keep_others=True)
        )

    def check(self, *names: str) -> "Inputs":
        """Validate tables eagerly, so that a schema mismatch fails the job before it writes anything."""
        run_concurrently(
            self.spark, *(lambda name=name: getattr(self, name) for name in names)
        )
        return self

    def replace(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables replaced."""
        updated = Inputs(self.spark, self.folder, **tables)
        updated._stored, updated._tables = (
            self._stored | updated._stored,
            self._tables | updated._tables,
        )
        return updated

    def of_accounts(self, aans: Sequence[str] | None, *extra_tables: str) -> "Inputs":
        """Filter the account links, relations and ``extra_tables`` to the parcels of the given accounts.

        This covers the accounts' own pids and directly related ones. If ``aans`` is ``None``, nothing is filtered.
        """
        if aans is None:
            return self
        account_pids = Keys(Keys(aans).filter(self.accounts, "aan").select("pid"))
        relations = account_pids.filter(self.relations)
        pids = account_pids | Keys(relations.select("related_pid"))
        filtered_tables = {
            name: pids.filter(getattr(self, name))
            for name in ("accounts", *extra_tables)
        }
        return self.replace(relations=relations, **filtered_tables)

    def manual_list(self, name: str) -> DataFrame:
        """Return the entries of a manually maintained list: ``removal``, ``addition``, ``watch`` or ``trace``."""
        return self.manual_lists.where(f"list_name = {literal(name)}").drop("list_name")

    def feed(self, name: str) -> DataFrame:
        """Read the named edit feed as a stream of incoming Parquet files."""
        self.check(name)
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame:
        if self.folder is None:
            raise ValueError(
                f"Table {name} is needed, but neither it nor a folder was given."
            )
        store = Store(self.spark, self.folder)
        if store.has(name):
            return store.read(name, with_layout=True)
        for file_format in (*TYPED_FORMATS, *TEXT_FORMATS):
            if store.holds_path(path := f"{name}.{file_format}"):
                reader = self.spark.read.format(file_format)
                if file_format in TEXT_FORMATS:
                    # Type inference would parse account numbers as integers and drop their leading zeros.
                    file_schema = (
                        reader.options(**STRICT_CSV_OPTIONS, primitivesAsString=True)
                        .load(f"{self.folder}/{path}")
                        .schema
                    )
                    reader = reader.schema(_apply_declared_types(file_schema, name))
                table = reader.load(f"{self.folder}/{path}")
                return (
                    _repartition_small_file(table, store.file_size(path))
                    if "geom" in table.columns
                    else table
                )
        raise FileNotFoundError(f"There is no table {name} in {self.folder}.")


def _apply_declared_types(found: StructType, name: str) -> StructType:
    """Override a text file's schema with the declared types, adding any declared columns that the file lacks."""
    declared = StructType.fromDDL(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else ()
    return StructType(
        list({field.name.lower(): field for field in (*found, *declared)}.values())
    )


def _repartition_small_file(df: DataFrame, file_size: int) -> DataFrame:
    """Repartition a single file across all cores if it likely has too few row groups, as geometries are CPU-heavy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if SMALL_FILE < file_size <= ROW_GROUP * (parallelism // 2)
        else df
    )


def _conform_input(table: DataFrame, name: str, keep_others: bool = False) -> DataFrame:
    if ("geom", "binary") in table.dtypes:
        table = table.withColumn("geom", shape_from_wkb("geom"))
    return conform(table, INPUT_SCHEMAS[name], name, keep_others)
