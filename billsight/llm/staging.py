"""Intermediate tables in the shared work folder, and joins that broadcast only after counting rows."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsight.session import work_path

# At most this many narrow rows (a few numbers each) are sent to every executor.
BROADCAST_ROWS = 200_000
_CHUNK = 1024
# A task holds a whole group of rows in memory while it writes or reads one; Parquet's own 128 MB would add up over a machine's tasks.
_ROW_GROUP_BYTES = 16 << 20


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frees_memory(task: Task) -> Task:
    """Give the memory that a task has used back to the system when it ends.

    Spark keeps Python workers for later tasks, and what idle ones hold on to
    would add up beside those that run.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # there is none outside glibc
            trim(0)

    return run


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new table in the shared folder and read them back.

    Later steps then start from files that outlive any executor.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a staged, narrow table for broadcast if it is small; else Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def summed_arrays(
    df: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], width: int, dtype: str = "float64"
) -> np.ndarray:
    """Add up one array of a fixed width over all rows.

    ``add`` adds a batch to its task's array. The tasks' arrays are cut into
    chunks, and each chunk is summed in one place as it streams past, so
    neither the tasks nor the result grow with the data.
    """
    columns = pa.schema([("chunk", pa.int32()), ("part", pa.binary())])

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], schema=columns
        )

    @frees_memory
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(width, dtype), False
        for batch in batches:
            add(batch, total)
            seen = True
        if seen:
            yield rows({k: total[i : i + _CHUNK] for k, i in enumerate(range(0, width, _CHUNK))})

    @frees_memory
    def of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(part.as_buffer(), dtype)
                totals[chunk] = totals[chunk] + values if chunk in totals else values
        yield rows(totals)

    schema = "chunk int, part binary"
    merged = df.mapInArrow(of_task, schema).repartition("chunk").mapInArrow(of_chunks, schema)
    total = np.zeros(width, dtype)
    for row in merged.collect():
        values = np.frombuffer(row.part, dtype)
        total[row.chunk * _CHUNK : row.chunk * _CHUNK + len(values)] = values
    return total
