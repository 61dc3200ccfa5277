"""Run a function on columns of every row in Arrow slices of bounded size, keeping the row beside its result."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Text handed to one call; what a call allocates is a small multiple of this, however many rows a batch has.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the bytes of its second column pass ``most``; one longer value is a slice of its own."""
    sized = batch.column(1)
    if not (pa.types.is_string(sized.type) or pa.types.is_large_string(sized.type)):
        yield batch
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(sized), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def map_rows(
    rows: DataFrame, value: Column, function: Callable[[pa.Array], list], result: str, keep: list[str] | None = None
) -> DataFrame:
    """``row`` (the named columns of each row, all by default) beside ``result`` (a struct with the DDL ``result``).

    ``function`` gets ``value`` as an Arrow array and returns one sequence per field. Rows stay packed in
    one column, so no name can clash, repeated ids need no join back, and nothing is shuffled.
    """
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep or rows.columns]).alias("row"), value.alias("value"))
    fields = StructType.fromDDL(result)
    schema = StructType([StructField("row", packed.schema["row"].dataType), StructField("result", fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        wanted = to_arrow_schema(fields)
        for batch in batches:
            for part in slices(batch, SLICE_BYTES) if batch.num_rows else ():
                columns = [pa.array(c, type=f.type) for c, f in zip(function(part.column(1)), wanted)]
                found = pa.StructArray.from_arrays(columns, fields=list(wanted))
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=["row", "result"])

    return packed.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives none."""
    return pc.fill_null(texts, "").cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()
