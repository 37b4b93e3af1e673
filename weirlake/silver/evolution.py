"""Schema evolution for columns added to a source table."""

from pyspark.sql import DataFrame, SparkSession

from weirlake.bronze.ingest import BronzeLog
from weirlake.silver.table import SilverTable, union_ranked_feeds
from weirlake.sources.dataset import open_dataset
from weirlake.storage.scratch import job_folder
from weirlake.streaming.runner import UNTIL_CAUGHT_UP, await_all
from weirlake.tables import CUSTOMERS, Field, FieldKind

LOYALTY_CUSTOMERS = CUSTOMERS.widened(
    Field("loyalty_tier", FieldKind.TEXT), Field("marketing_opt_in", FieldKind.FLAG)
)


def schema_evolution_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add two loyalty columns to the silver customer table and resume merging with the new schema.

    The merge first processes the backlog with the old schema, then restarts from the same
    checkpoint with the new schema. The added columns read as null in existing files.
    """
    dataset = open_dataset(spark, data_dir)
    folder = job_folder(spark, output_dir, "loyalty_customers")

    def merge_pending_events(table: SilverTable) -> None:
        source_log = BronzeLog(spark, table.spec, f"{folder}/bronze")
        events = union_ranked_feeds(
            dataset.bronze_stream(table.spec), source_log.stream()
        )
        await_all(
            [
                table.start_merging(
                    events, f"{folder}/checkpoints/silver", UNTIL_CAUGHT_UP
                )
            ]
        )

    original_table = SilverTable(spark, CUSTOMERS, f"{folder}/silver")
    if "loyalty_tier" not in original_table.read().columns:
        original_table.seed(dataset.before_log(CUSTOMERS))
        merge_pending_events(original_table)
    evolved_table = original_table.evolve(LOYALTY_CUSTOMERS)
    bronze_log = BronzeLog(spark, evolved_table.spec, f"{folder}/bronze")
    await_all(
        [
            bronze_log.start_landing(
                dataset.broker, f"{folder}/checkpoints/bronze", UNTIL_CAUGHT_UP
            )
        ]
    )
    merge_pending_events(evolved_table)
    return evolved_table.rows()
