"""Where streams keep what they have to remember.

Spark holds the state of a stream in its executors' memory by default.  The
keys of all counted lines outgrow that, and the executors then spend their
time on collecting garbage.  RocksDB keeps them on the executors' disks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STORE = "spark.sql.streaming.stateStore"
PROVIDER = f"{_STORE}.providerClass"
ON_DISK = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch then writes down its own changes rather than the whole state.
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # One limit for all stores of an executor, however many partitions it has.
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state on disk, unless the session names a store of its own."""
    is_free = spark.conf.get(PROVIDER, None) is None
    chosen = {name: value for name, value in ON_DISK.items() if is_free and spark.conf.get(name, None) is None}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in chosen:
            spark.conf.unset(name)
