"""Apply vectorised Arrow UDFs to a column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def map_slices(
    func: Callable[..., pa.Array],
    column: Column,
    return_type: str,
    size: int = 2**20,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func``, which returns one value per row, to a string or array column without nulls.

    Each call receives at most ``size`` bytes or array elements, or one oversized row, plus the matching rows of the
    ``beside`` columns. Spark sizes its batches by row count, which is a poor proxy for memory use with long documents.
    """

    def map_multi_column(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _iter_slices(batch[0], size):
                yield func(*(values[row_slice] for values in batch))

    def map_single_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_multi_column((values,) for values in batches)

    return arrow_udf(map_multi_column if beside else map_single_column, return_type)(
        column, *beside
    )


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slice_by_size(length_func(values).to_numpy(), size)


def slice_by_size(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``lengths`` sum to at most ``size``. An oversized element gets its own slice."""
    boundaries = offsets(lengths)
    start = 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(boundaries, boundaries[start] + size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    boundaries = offsets(ends - starts)
    return np.arange(boundaries[-1]) + np.repeat(
        starts - boundaries[:-1], ends - starts
    )
