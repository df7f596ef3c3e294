"""Helpers for applying Python functions to text columns in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

# Intermediate arrays are many times larger than the text, and are fastest when they fit in cache.
MAX_CHUNK_BYTES = 2**18


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def pieces(texts: pa.Array, chunk_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes. A single text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(end_offsets.searchsorted(end_offsets[start] + chunk_bytes))
        yield slice(start, stop)
        start = stop


def apply_to_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF that returns one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for chunk in pieces(texts):
                yield func(
                    texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)
                )

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(
        struct(utf8(text), *extra_cols)
    )


def flat_map_texts(
    df: DataFrame, func: Callable[..., dict], schema: str, *extra_cols: Column | str
) -> DataFrame:
    """Flat-map with ``func(texts, *extra_cols)``, which returns any number of rows as named arrays."""

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, *extra_arrays = batch.columns
            for chunk in pieces(texts):
                columns = func(
                    texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)
                )
                yield pa.record_batch(columns)

    return df.select(utf8("text"), *extra_cols).mapInArrow(expand, schema)
