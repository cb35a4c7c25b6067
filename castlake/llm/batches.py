"""Memory of Python workers: the size of their batches, and what they keep between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_DEFAULT, DOCUMENTS = "10000", "1000"


def document_batches(spark: SparkSession) -> None:
    """Hand over at most 1,000 rows at a time, unless the session has a setting of its own.

    Spark's default suits narrow rows. A batch of 10,000 documents takes tens of megabytes,
    several times over, in each worker and outside the heap of its executor.
    """
    if spark.conf.get(SETTING) == SPARK_DEFAULT:
        spark.conf.set(SETTING, DOCUMENTS)


def giving_back(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow``, whose workers return freed memory to the system at its end.

    Spark keeps its workers for the next task, which may run other code. Without this each of
    them would hold the most memory that any earlier task needed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)       # where the C library has it
        if trim:
            trim(0)

    return run
