"""Helpers shared by the corpus operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.sinks import stored

#: Text given to one step of a vectorised function, in bytes.
SLICE_BYTES = 4 << 20


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``key``, a number of its own for each row, and ``row``, all columns together.

    Operators that drop or change single rows decide by this key: a doc_id may be
    missing or shared. The rows are stored, so a repeated task sees the same keys.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), "keyed",
                  codec="zstd")


def chosen(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``keyed`` rows whose key is in ``keys``, and all others.

    No text moves for this: the keys are sent to the rows, as bitmaps with one bit
    for each row, so even the keys of a large corpus are small.
    """
    place = F.bitmap_bit_position("key")
    maps = stored(keys.groupBy(F.bitmap_bucket_number("key").alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits")),
                  "chosen-keys")
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(maps), F.bitmap_bucket_number("key") == F.col("bucket"), "left")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return joined.filter(found).select("key", "row"), joined.filter(~found).select("key", "row")


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``, so long texts don't pile up."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            size += n or 0
            if size >= most:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
