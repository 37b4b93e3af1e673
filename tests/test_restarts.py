"""Streaming jobs that get their input in portions, are stopped in between, and crash midway."""

from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.statements import assert_job_matches_sql
from tests.support import assert_matches_sql, name_of, run_cases_concurrently
from weirlake import bronze, live, plans, silver
from weirlake.live.category_demand import CategoryDemand
from weirlake.live.duckdb_sql import CATEGORY_DEMAND
from weirlake.sources.dataset import open_dataset
from weirlake.storage import keyed
from weirlake.storage.files import Folder
from weirlake.tables import ORDER_ITEMS, PRODUCTS

NUM_BATCHES = 3

APPEND_JOBS = [
    bronze.bronze_ingest_all,
    bronze.bronze_ingest_customers,
    bronze.bronze_ingest_customers_flat,
    bronze.dead_letter_messages,
    bronze.union_change_feed,
]
MERGE_JOBS = [
    plans.lakehouse_end_to_end,
    silver.schema_evolution_customers,
    silver.silver_merge_all,
    silver.silver_merge_customers,
]
LIVE_JOBS = [getattr(live, name) for name in live.__all__]


class StagedCrash(Exception):
    pass


class CrashInjector:
    """Lets a set number of table commits under a folder through, and crashes after the last."""

    def __init__(self, patch):
        self.commits_left = {}
        write_once = Folder.write_once

        def write_then_crash(folder, name, text):
            written = write_once(folder, name, text)
            for root in filter(folder.path.startswith, list(self.commits_left)):
                self.commits_left[root] -= 1
                if self.commits_left[root] <= 0:
                    raise StagedCrash
            return written

        patch.setattr(Folder, "write_once", write_then_crash)

    def run(self, job, spark, data_dir, output_dir, commits):
        self.commits_left[output_dir] = commits
        with suppress(StagedCrash, StreamingQueryException):
            job(spark, str(data_dir), output_dir)
        return self.commits_left.pop(output_dir) <= 0


def write_input_batch(source, target, portion):
    """Add one more portion of each log, in no order of time, and the silver tables at first."""
    for path in Path(source).glob("*.parquet"):
        rows = pq.read_table(path)
        if not path.name.startswith("silver"):
            rows = rows.take(list(range(portion, rows.num_rows, NUM_BATCHES)))
        elif portion:
            continue
        (target / path.name).mkdir(exist_ok=True)
        pq.write_table(rows, target / path.name / f"{portion}.parquet")


@pytest.fixture(scope="module")
def outcomes(request, spark, huge, odd_shop, tmp_path_factory):
    def check(job):
        session = huge if job in LIVE_JOBS else spark
        data_dir = tmp_path_factory.mktemp(job.__name__)
        output_dir = str(data_dir / "output")
        for portion in range(NUM_BATCHES):
            write_input_batch(odd_shop, data_dir, portion)
            if portion and job not in APPEND_JOBS:
                crashed = saboteur.run(
                    job, session, data_dir, output_dir, commits=portion
                )
                assert crashed or portion > 1
            assert_job_matches_sql(job, session, data_dir, output_dir=output_dir)
        assert_job_matches_sql(job, session, data_dir, output_dir=output_dir)

    with pytest.MonkeyPatch.context() as patch:
        # Tables then fold their segments between portions, as they would in a long run.
        patch.setattr(keyed, "MAX_SEGMENTS", 2)
        saboteur = CrashInjector(patch)
        return run_cases_concurrently(
            request, test_result_is_exact_after_every_portion, check
        )


@pytest.mark.parametrize("job", MERGE_JOBS + LIVE_JOBS + APPEND_JOBS, ids=name_of)
def test_result_is_exact_after_every_portion(request, outcomes, job):
    outcomes[request.node.name].result()


def test_live_table_counts_nothing_twice_after_losing_its_checkpoint(
    spark, odd_shop, tmp_path
):
    data = open_dataset(spark, odd_shop)
    demand = CategoryDemand(spark, str(tmp_path), lambda: data.silver(PRODUCTS))
    demand.run(data.bronze_stream(ORDER_ITEMS))
    demand.checkpoint = str(tmp_path / "new_checkpoint")
    assert_matches_sql(
        demand.run(data.bronze_stream(ORDER_ITEMS)), CATEGORY_DEMAND, odd_shop
    )
