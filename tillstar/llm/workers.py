"""Run vectorised Arrow functions on executors over size-limited slices of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstar.session import scratch_path
from tillstar.sources.files import Location

# Intermediate arrays use tens of bytes per byte of text, and are fastest when they fit in a CPU core's cache.
SLICE_BYTES = 2**19

_library_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors via the shared scratch directory, once per application."""
    if spark.sparkContext in _library_shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was loaded from a --py-files archive that the executors already have.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = Location(spark, f"{scratch_path(spark, 'library')}.zip")
        zip_location.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri)
    _library_shipped_to.add(spark.sparkContext)


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return contiguous row slices of about ``slice_bytes`` bytes of text. Individual texts are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    offsets = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1),
        len(texts),
    ]
    return (
        slice(start, stop) for start, stop in zip(offsets, offsets[1:]) if start < stop
    )


def map_text_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow`` to batches with about ``slice_bytes`` bytes in their ``text`` column."""
    ship_library(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch["text"], slice_bytes)
        )

    return df.mapInArrow(apply_to_slices, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps an array of texts to an array of the same length."""
    ship_library(SparkSession.active())

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    return arrow_udf(apply_to_slices, return_type)
