"""Writer leases that prevent concurrent processes from writing to the same tables.

Object stores have no atomic rename, so two processes could both appear to commit the same
version. Each writer therefore creates its own lease file before checking for other writers'
leases. If two start at the same time, at least one detects the other and aborts.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import SparkSession

from weirlake.storage.files import Folder

LEASE = timedelta(minutes=2)

_THIS_PROCESS = f"{uuid4().hex}-"


class ConcurrentWriterError(RuntimeError):
    """Raised when another process holds a write lease on the same tables."""


@contextmanager
def sole_writer(
    spark: SparkSession, path: str, lease: timedelta = LEASE
) -> Iterator[None]:
    """Hold an exclusive write lease on ``path``, shared by all threads of this process.

    The lease is renewed while the block runs. If the process crashes, it expires after ``lease``.
    """
    folder = Folder(spark, f"{path}/_writers")
    stop_event = threading.Event()
    lease_files = [_write_lease_file(folder)]

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / 4):
            lease_files.append(_write_lease_file(folder))
            folder.remove_own(lease_files.pop(0))

    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        expiry_cutoff = time.time() - lease.total_seconds()
        for name, modified_at in folder.modification_times().items():
            if modified_at > expiry_cutoff and not name.startswith(_THIS_PROCESS):
                raise ConcurrentWriterError(
                    f"another process is writing {path}, or was until lately"
                )
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        for lease_file in lease_files:
            folder.remove_own(lease_file)


def _write_lease_file(folder: Folder) -> str:
    name = folder.new_name(_THIS_PROCESS)
    folder.write_bytes(name, b"")
    return name
