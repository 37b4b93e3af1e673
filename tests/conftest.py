import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import write_edge_case_shop
from weirlake.operators.sizing import HOT_KEY_ROWS, SMALL_INPUT_BYTES

# The suite runs thousands of tiny jobs, so startup overhead dominates the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Fixtures that are safe to share across test threads.
SHARED_FIXTURES = {
    *("spark", "huge", "vast"),
    *(
        "shop",
        "large_shop",
        "odd_shop",
        "empty_shop",
        "corpus",
        "odd_corpus",
        "empty_corpus",
    ),
}


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's selected tests in a thread pool if their fixtures are thread-safe.

    Small Spark jobs spend most of their time waiting, so this is much faster than a serial run.
    """
    kwargs_by_test = {}
    for test in request.session.items:
        arg_names = signature(test.function).parameters.keys()
        params = test.callspec.params if hasattr(test, "callspec") else {}
        direct_params = params.keys() - vars(test.module).keys()
        if (
            test.module is request.module
            and arg_names <= SHARED_FIXTURES | direct_params | {"tmp_path"}
        ):
            arg_values = {
                name: request.getfixturevalue(name)
                for name in arg_names & SHARED_FIXTURES
            }
            arg_values |= params | {"tmp_path": tmp_path_factory.mktemp("side_by_side")}
            kwargs_by_test[test] = {name: arg_values[name] for name in arg_names}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            test: pool.submit(test.function, **kwargs)
            for test, kwargs in kwargs_by_test.items()
        }


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test already run by ``side_by_side`` instead of rerunning it."""
    if future := pyfuncitem.funcargs.get("side_by_side", {}).get(pyfuncitem):
        future.result()
        return True
    return None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, since results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def huge(spark):
    """Create a session that forces large-input query plans and uses a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, 0)
    session.conf.set(HOT_KEY_ROWS, 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_shop(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_edge_case_shop(
        tmp_path_factory.mktemp("empty_shop"), events_per_table=0
    )
