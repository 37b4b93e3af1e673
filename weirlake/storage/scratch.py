"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from weirlake.storage.buckets import read_buckets, write_buckets
from weirlake.storage.files import Folder

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single JVM may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirlake-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's output path: ``name`` under ``output_dir`` or a new shared directory."""
    return f"{output_dir or f'{shared_root(spark)}/weirlake-{uuid4().hex}'}/{name}"


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Truncate lineage by writing the rows to shared storage, where they survive executor loss.

    Unlike an RDD checkpoint, the result supports column pruning and has size statistics that Spark
    uses to choose join strategies. The files are deleted on application exit, by ``discard``, or,
    unless ``lasting`` is set, when an enclosing ``short_lived_scratch`` block exits.
    """
    spark = rows.sparkSession
    root = Folder(spark, shared_root(spark))
    name = root.new_name("weirlake-step-")
    # Dictionary encoding takes about a third of the write time, too costly for temporary files.
    rows.write.option("parquet.enable.dictionary", False).parquet(root.child(name))
    materialized_df = spark.read.schema(rows.schema).parquet(root.child(name))
    return _register_cleanup(materialized_df, root, name, lasting)


def materialize_buckets(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed so that repeated joins on ``keys`` avoid a shuffle."""
    spark = rows.sparkSession
    root = Folder(spark, shared_root(spark))
    name = root.new_name("weirlake-step-")
    write_buckets(rows.repartition(buckets, *keys), root.qualified(name), keys, buckets)
    materialized_df = read_buckets(
        spark, root.qualified(name), rows.schema, keys, buckets
    )
    return _register_cleanup(materialized_df, root, name)


def discard(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``, ignoring any others."""
    for df in frames:
        if cleanup_fn := _CLEANUP_CALLBACKS.pop(df, None):
            cleanup_fn()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch files that this thread materialized within the block.

    Streams run indefinitely, so they can't rely on cleanup at application exit.
    """
    with ExitStack() as stack:
        stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(stack))
        yield


def _register_cleanup(
    df: DataFrame, root: Folder, name: str, lasting: bool = False
) -> DataFrame:
    if not lasting and (stack := _CLEANUP_STACK.get()):
        stack.callback(discard, df)
    else:
        root.remove_own(name, at_exit=True)
    _CLEANUP_CALLBACKS[df] = partial(root.remove_own, name)
    return df
