"""Adding computed columns to a table, one bounded slice of Arrow rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.session import fresh_folder

# Text per slice. A single longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
# How to store slices that are rows of some megabytes, so that few of them are held at once.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, cut where ``column`` reaches ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def map_slices(
    rows: DataFrame,
    text: str,
    schema: str,
    function: Callable[[pa.RecordBatch], dict],
    keep: list[str] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Rows of ``function(slice)``, after the columns in ``keep`` (all by default).

    ``function`` returns one array or list for each column of ``schema``. An
    input column that has the name of a new one, in any case, is replaced.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in taken]
    result = StructType([*(rows.schema[c] for c in kept), *added.fields])
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, size):
                made = function(part)
                new = [a if isinstance(a := made[f.name], pa.Array) else pa.array(a, f.type) for f in types]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=result.names)
        # The next task may be another stage's, and this process stays alive for it.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, result)


def per_slice(
    rows: DataFrame, text: str, schema: str, function: Callable[[pa.RecordBatch], dict], size: int = SLICE_BYTES
) -> DataFrame:
    """Rows of any number that ``function`` makes of each slice, without the input's own columns."""
    return map_slices(rows, text, schema, function, keep=[], size=size)


def saved(rows: DataFrame, label: str, **options: int | str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later steps start from there.

    ``options`` are those of the Parquet writer.
    """
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
