import pytest

from tests.llm.corpus import write_edge_case_corpus
from weirlake.llm.parcels import BUCKET_RECORDS_CONF, FAN_OUT_CONF
from weirlake.operators.sizing import HOT_KEY_ROWS, SMALL_INPUT_BYTES


@pytest.fixture(scope="session")
def vast(spark):
    """Create a session that forces large-corpus plans: hot-key splitting and two-stage shuffles."""
    session = spark.newSession()
    settings = {
        SMALL_INPUT_BYTES: 0,
        HOT_KEY_ROWS: 4,
        BUCKET_RECORDS_CONF: 600,
        FAN_OUT_CONF: 3,
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("empty_corpus"), rows=0)


@pytest.fixture(scope="session")
def corpus(data_root):
    return f"{data_root}/sf0.01"
