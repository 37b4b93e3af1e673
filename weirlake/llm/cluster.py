"""Cluster helpers for the text operators: code distribution and checkpoints with shuffle cleanup."""

import io
import threading
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from weirlake.settings import session_setting
from weirlake.storage.files import Folder
from weirlake.storage.scratch import materialize, shared_root

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHIP_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        root = Folder(spark, shared_root(spark))
        name = root.new_name("weirlake-code-")
        root.write_bytes(f"{name}/{name}.zip", archive.getvalue())
        root.remove_own(name, at_exit=True)
        spark.sparkContext.addPyFile(root.child(f"{name}/{name}.zip"))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def checkpoint(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared folder and clean up the upstream shuffle files.

    Spark otherwise keeps those files until garbage collection, so an operator's stages would
    accumulate several times the corpus size on executor disks. If ``lasting`` is set, the
    checkpoint outlives an enclosing ``short_lived_scratch`` block.
    """
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(rows, lasting)
