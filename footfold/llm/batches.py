"""Running array functions over a text column, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``size`` bytes of text; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def with_text_columns(
    df: DataFrame,
    function: Callable[[pa.Array], dict[str, object]],
    fields: list[T.StructField],
    text: str = "text",
) -> DataFrame:
    """``df`` with the columns that ``function`` makes from a slice of its texts.

    An input column named like a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in new]
    schema = T.StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = function(part.column(text))
                arrays = [part.column(f.name) for f in kept] + [pa.array(made[f.name]) for f in fields]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)
