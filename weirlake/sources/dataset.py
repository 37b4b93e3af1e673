"""Job input datasets, backed by a folder of tables or by a pipeline's tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from weirlake.config import LakeConfig
from weirlake.operators.changes import Tables, union_all
from weirlake.reporting import create_report_df
from weirlake.sources.broker import Broker, MessageArchive
from weirlake.sources.parquet import stream_parquet
from weirlake.sources.stored import read_table
from weirlake.storage.files import Folder
from weirlake.storage.versioned import VersionedTable
from weirlake.tables import ALL_TABLES, TableSpec


class Dataset(ABC):
    """Read-only access to raw messages, bronze logs and silver tables with declared schemas."""

    @property
    @abstractmethod
    def broker(self) -> Broker:
        """The source of raw messages."""

    @abstractmethod
    def bronze(self, spec: TableSpec) -> DataFrame:
        """Read a table's full change log."""

    @abstractmethod
    def bronze_stream(self, spec: TableSpec, infer_schema: bool = False) -> DataFrame:
        """Stream a change log; ``infer_schema`` uses the file schema instead of the declared one."""

    @abstractmethod
    def stored_silver(self, spec: TableSpec) -> DataFrame:
        """Read a silver table with its stored schema."""

    @abstractmethod
    def silver(self, spec: TableSpec) -> DataFrame:
        """Read a silver table with its declared columns."""

    @abstractmethod
    def has_silver(self, spec: TableSpec) -> bool:
        """Return whether a silver table exists."""

    @abstractmethod
    def before_log(self, spec: TableSpec) -> DataFrame:
        """Read a table's state before its first change event, the baseline for its history."""

    @abstractmethod
    def tables_before_log(self) -> Tables:
        """Return the initial state of every table that predates its change log."""

    def silver_tables(self) -> Tables:
        return {spec: self.silver(spec) for spec in ALL_TABLES if self.has_silver(spec)}

    def bronze_logs(self, specs: Iterable[TableSpec] = ALL_TABLES) -> Tables:
        return {spec: self.bronze(spec) for spec in specs}


class FolderDataset(Dataset):
    """``silver_<table>.parquet``, ``bronze_<table>.parquet`` and ``cdc_messages.parquet``.

    Each is a Parquet file or folder. They follow each other in time: the logs are not yet merged
    into silver, and the messages are not yet landed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def broker(self) -> MessageArchive:
        return MessageArchive(self.spark, f"{self.folder}/cdc_messages.parquet")

    def bronze(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.bronze_schema).parquet(
            self._path("bronze", spec)
        )

    def bronze_stream(self, spec: TableSpec, infer_schema: bool = False) -> DataFrame:
        schema = None if infer_schema else spec.bronze_schema
        return stream_parquet(self.spark, self._path("bronze", spec), schema)

    def stored_silver(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.parquet(self._path("silver", spec))

    def silver(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.row_schema).parquet(
            self._path("silver", spec)
        )

    def has_silver(self, spec: TableSpec) -> bool:
        return Folder(self.spark, self._path("silver", spec)).exists()

    def before_log(self, spec: TableSpec) -> DataFrame:
        return self.silver(spec)

    def tables_before_log(self) -> Tables:
        return self.silver_tables()

    def _path(self, layer: str, spec: TableSpec) -> str:
        return f"{self.folder}/{layer}_{spec.name}.parquet"


class LakeDataset(Dataset):
    """The broker and tables of a possibly running pipeline. Silver holds the current state."""

    def __init__(self, spark: SparkSession, config: LakeConfig):
        self.spark = spark
        self.config = config
        self._starting = config.starting_silver and FolderDataset(
            spark, config.starting_silver
        )
        self._earlier = config.earlier_bronze and FolderDataset(
            spark, config.earlier_bronze
        )

    @property
    def broker(self) -> Broker:
        return self.config.broker(self.spark)

    def bronze(self, spec: TableSpec) -> DataFrame:
        historical_logs = [self._earlier.bronze(spec)] if self._earlier else []
        replayed_events = self._events(spec, self.config.replayed_path(spec))
        return union_all([*historical_logs, self.streamed(spec), replayed_events])

    def streamed(self, spec: TableSpec) -> DataFrame:
        """Read the bronze events written by the table's ingestion stream."""
        return self._events(spec, self.config.bronze_path(spec))

    def bronze_stream(self, spec: TableSpec, infer_schema: bool = False) -> DataFrame:
        schema = None if infer_schema else spec.landed_schema
        bronze_df = stream_parquet(self.spark, self.config.bronze_path(spec), schema)
        events = bronze_df.select(*spec.bronze_schema.names)
        return (
            self._earlier.bronze_stream(spec).union(events) if self._earlier else events
        )

    def stored_silver(self, spec: TableSpec) -> DataFrame:
        return read_table(self.spark, self.config.silver_path(spec))

    def silver(self, spec: TableSpec) -> DataFrame:
        return self.stored_silver(spec).select(*spec.columns)

    def has_silver(self, spec: TableSpec) -> bool:
        return VersionedTable(self.spark, self.config.silver_path(spec)).exists()

    def before_log(self, spec: TableSpec) -> DataFrame:
        if self._starting and self._starting.has_silver(spec):
            return self._starting.silver(spec)
        return create_report_df(self.spark, [], spec.row_ddl)

    def tables_before_log(self) -> Tables:
        return {spec: self.before_log(spec) for spec in ALL_TABLES}

    def _events(self, spec: TableSpec, path: str) -> DataFrame:
        paths = [path] if Folder(self.spark, path).exists() else []
        bronze_df = self.spark.read.schema(spec.landed_schema).parquet(*paths)
        return bronze_df.select(*spec.bronze_schema.names)


def open_dataset(spark: SparkSession, location: str) -> Dataset:
    """Open a dataset from a folder or from a pipeline's ``.toml`` config file."""
    if is_config_file(location):
        return LakeDataset(spark, LakeConfig.load(location))
    return FolderDataset(spark, location)


def is_config_file(location: str) -> bool:
    return str(location).endswith(".toml")
