"""End-to-end pipeline: messages to bronze, bronze to silver, silver to the gold order summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirlake.bronze.ingest import BronzeLog
from weirlake.concurrency import run_in_parallel
from weirlake.config import LakeConfig
from weirlake.gold.gate import QualityGate
from weirlake.gold.incremental import IncrementalOrderSummary
from weirlake.gold.order_summary import (
    SUMMARY_COLUMNS,
    SUMMARY_INPUTS,
    refresh_order_summary,
)
from weirlake.operators.changes import union_all
from weirlake.quality.profile import validate_tables
from weirlake.silver.maintenance import optimize_and_vacuum
from weirlake.silver.table import SilverTable, union_ranked_feeds
from weirlake.sources.dataset import FolderDataset, is_config_file
from weirlake.storage.files import Folder
from weirlake.storage.lease import sole_writer
from weirlake.storage.scratch import job_folder
from weirlake.storage.versioned import VersionedTable
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all
from weirlake.streaming.supervisor import StreamSupervisor
from weirlake.tables import ALL_TABLES, ORDERS, PAYMENTS, TableSpec

_GOLD_TABLE = "gold_order_summary"


class ValidationError(RuntimeError):
    """Raised when a table is unreadable or has unexpected columns or rows."""


class Lakehouse:
    """A bronze-to-gold pipeline. Every stage resumes from its own checkpoint or is idempotent.

    Silver and gold each allow a single writer process. Concurrent writers are rejected.
    """

    def __init__(self, spark: SparkSession, config: LakeConfig):
        self.spark = spark
        self.config = config
        self.bronze: dict[TableSpec, BronzeLog] = {}
        self.silver: dict[TableSpec, SilverTable] = {}
        for spec in ALL_TABLES:
            self.bronze[spec] = BronzeLog(spark, spec, config.bronze_path(spec))
            self.silver[spec] = SilverTable(spark, spec, config.silver_path(spec))
        self.gold = VersionedTable(spark, f"{config.gold_dir}/order_summary")
        self.live_gold = IncrementalOrderSummary(
            spark, f"{config.gold_dir}/live_summary"
        )
        self.quality_reports = VersionedTable(
            spark, f"{config.gold_dir}/quality_reports"
        )
        self.supervisor = StreamSupervisor(spark, f"{config.gold_dir}/stream_progress")

    def check_storage(self) -> None:
        """Fail before any stream starts if a storage location is not writable."""
        for location in self.config.locations:
            Folder(self.spark, location).check_writable()

    def start_landing(self, spec: TableSpec, trigger: str) -> StreamingQuery:
        """Start the stream that ingests a table's topic into bronze."""
        checkpoint = f"{self.config.checkpoint_dir}/bronze/{spec.name}"
        return self.bronze[spec].start_landing(
            self.config.broker(self.spark), checkpoint, trigger
        )

    def start_merging(self, spec: TableSpec, trigger: str) -> StreamingQuery:
        """Start the stream that merges a table's bronze changes into silver.

        First evolves the silver schema with newly declared columns and seeds the table if needed.
        """
        table = self.silver[spec]
        feeds = [self.bronze[spec].stream()]
        if table.exists():
            table.evolve(spec)
        if self.config.starting_silver:
            seed_dataset = FolderDataset(self.spark, self.config.starting_silver)
            if seed_dataset.has_silver(spec):
                table.seed(seed_dataset.silver(spec))
        if self.config.earlier_bronze:
            backfill_dataset = FolderDataset(self.spark, self.config.earlier_bronze)
            feeds.insert(0, backfill_dataset.bronze_stream(spec))
        checkpoint = f"{self.config.checkpoint_dir}/silver/{spec.name}"
        return table.start_merging(union_ranked_feeds(*feeds), checkpoint, trigger)

    def refresh_gold(self) -> DataFrame:
        """Rebuild the gold order summary from silver, subject to the quality gate if configured."""
        silver = {spec: self.silver[spec].rows() for spec in SUMMARY_INPUTS}
        max_failure_percent = self.config.max_failure_percent
        with sole_writer(self.spark, self.config.gold_dir):
            if max_failure_percent is None:
                input_rows = sum(
                    self.silver[spec].latest().stored_rows for spec in silver
                )
                return refresh_order_summary(silver, self.gold, input_rows)
            gate = QualityGate(silver, self.gold, self.quality_reports)
            gate.run(max_failure_percent)
        if failures := gate.failures(max_failure_percent):
            raise ValidationError(f"gold was left as it is: {failures}")
        return self.gold.read()

    def follow_gold(self) -> DataFrame:
        """Incrementally update the live summary for changed orders; return the changed rows."""
        with sole_writer(self.spark, self.config.gold_dir):
            return self.live_gold.follow(self.silver)

    def optimize(self) -> DataFrame:
        """Compact the silver tables and return a report. Active merge streams auto-compact."""
        with sole_writer(self.spark, self.config.silver_dir):
            reports = run_in_parallel(
                self.spark, optimize_and_vacuum, self.silver.values()
            )
        return union_all(reports.values())

    def validate(self) -> DataFrame:
        """Report columns and row counts of the six silver tables and the gold summary."""
        readers = {spec.name: table.rows for spec, table in self.silver.items()}
        return validate_tables(self.spark, {**readers, _GOLD_TABLE: self.gold.read})

    def catch_up(self) -> DataFrame:
        """Process all available messages through to gold, validate, and return the summary."""

        def ingest_and_merge(spec: TableSpec) -> None:
            await_all([self.start_landing(spec, UNTIL_CAUGHT_UP)])
            await_all([self.start_merging(spec, UNTIL_CAUGHT_UP)])

        self.check_storage()
        with sole_writer(self.spark, self.config.silver_dir):
            run_in_parallel(self.spark, ingest_and_merge, ALL_TABLES)
        summary = self.refresh_gold()
        require_consistent(self.validate())
        return summary

    def stream(self, until_caught_up: bool = False) -> DataFrame:
        """Run all bronze and silver streams under supervision; return their micro-batch metrics."""
        self.check_storage()
        trigger = UNTIL_CAUGHT_UP if until_caught_up else self.config.trigger_interval
        bronze = {
            f"bronze.{s.name}": partial(self.start_landing, s, trigger)
            for s in ALL_TABLES
        }
        silver = {
            f"silver.{s.name}": partial(self.start_merging, s, trigger)
            for s in ALL_TABLES
        }
        with sole_writer(self.spark, self.config.silver_dir):
            for streams in (bronze, silver) if until_caught_up else (bronze | silver,):
                self.supervisor.run(streams)
        return self.supervisor.metrics.read()


def require_consistent(report: DataFrame) -> None:
    """Raise if a post-refresh validation report shows unexpected columns or row counts."""
    expected = {spec.name: spec.columns for spec in ALL_TABLES} | {
        _GOLD_TABLE: list(SUMMARY_COLUMNS)
    }
    counts = {}
    for row in report.collect():
        if row.column_names != expected[row.table_name]:
            raise ValidationError(f"{row.table_name}: {row.error or row.column_names}")
        counts[row.table_name] = row.row_count
    # Each order produces one summary row, and each payment adds at most one more.
    if not 0 <= counts[_GOLD_TABLE] - counts[ORDERS.name] <= counts[PAYMENTS.name]:
        raise ValidationError(f"the summary's row count doesn't fit silver's: {counts}")


def lakehouse_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new messages, merge all changes into silver, then refresh and validate gold."""
    root = job_folder(spark, output_dir, "lakehouse")
    return _open_lakehouse(spark, data_dir, root, starting_silver=data_dir).catch_up()


def stream_progress_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the bronze and silver streams; return rows, rate and duration of every micro-batch."""
    root = job_folder(spark, output_dir, "supervised_streams")
    return _open_lakehouse(spark, data_dir, root).stream(until_caught_up=True)


def _open_lakehouse(
    spark: SparkSession, data_dir: str, root: str, **settings: str
) -> Lakehouse:
    """Load a pipeline from a config file, or create one under ``root`` for a dataset directory."""
    if is_config_file(data_dir):
        return Lakehouse(spark, LakeConfig.load(data_dir))
    archive = FolderDataset(spark, data_dir).broker.path
    config = LakeConfig.under(
        root, message_archive=archive, earlier_bronze=data_dir, **settings
    )
    return Lakehouse(spark, config)
