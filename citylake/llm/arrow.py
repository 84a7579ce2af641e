"""Arrow batches inside tasks: small slices in, record batches out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows turned into Python objects at a time; bounds a task's memory when texts are long.
SLICE_ROWS = 128


def map_slices(df: DataFrame, function: Callable[..., Iterable[list]], schema: str) -> DataFrame:
    """Apply ``function`` to the columns of ``df`` in slices of ``SLICE_ROWS`` rows.

    ``function`` gets one Python list per column and returns one list per column of
    ``schema``. An object with a ``start()`` method is started once in each task, to build
    what the task's slices share; ``start`` returns the function.
    """
    struct: StructType = _parse_datatype_string(schema)
    out = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = function.start() if hasattr(function, "start") else function
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                columns = call(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(columns, out)], schema=out
                )

    return df.mapInArrow(run, struct)
