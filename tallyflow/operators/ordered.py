"""Skew-tolerant window functions over the ordered rows of each key.

A standard window processes all rows of a key in one task. Here, hot keys are range-partitioned
into slices by the sort columns. Each slice is aggregated, the aggregates of its neighboring slices
are combined into one carry row, and the window runs over each slice plus its carry row. Slice
boundaries only affect load balancing; the result always matches that of a standard window.
"""

import copy
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from tallyflow.session import get_hot_key_threshold

# Caps the number of sliced keys and slice boundaries. Any key outside the top MAX_SLICES holds
# under 0.01% of the rows, and so does a slice.
MAX_SLICES = 10_000
# Slice count for a key just over the hot key threshold, so slices spread evenly across tasks.
_MIN_SLICES = 8

_SLICE = "_slice"
_SIDE = "_side"
_BEFORE, _INSIDE, _AFTER = -1, 0, 1


class _ScanColumn(NamedTuple):
    """Expressions for one output column: input, per-slice aggregate, carry value and result."""

    value: Column
    summary: Callable[[str], Column]
    carry: Callable[[str, WindowSpec], Column]
    result: Callable[[str, WindowSpec], Column]


class KeyOrder:
    """Window operations partitioned by key and ordered by numeric columns, nulls first.

    The constructor counts rows per key, and hot keys need additional passes, so `rows` should be
    materialized or cached. A key is hot if it has more than `spark.tallyflow.hotKeyRows` rows.
    """

    def __init__(self, rows: DataFrame, key: str, *order_cols: str):
        self._rows = rows
        self._key = key
        self._order = order_cols
        self._is_hot = self._slice = None
        threshold = get_hot_key_threshold(rows.sparkSession)
        key_counts = rows.groupBy(F.xxhash64(key).alias("key_hash")).agg(
            F.count("*").alias("n")
        )
        hot_keys = (
            key_counts.filter(F.col("n") > threshold)
            .orderBy(F.desc("n"))
            .take(MAX_SLICES)
        )
        if hot_keys:
            num_slices = min(
                MAX_SLICES, _MIN_SLICES * sum(row.n for row in hot_keys) // threshold
            )
            self._is_hot = F.xxhash64(key).isin([row.key_hash for row in hot_keys])
            self._slice = F.array(
                *_compute_slice_ids(rows, self._is_hot, order_cols, num_slices)
            )

    def over(self, rows: DataFrame) -> "KeyOrder":
        """Return a copy that reuses the ordering and slices for `rows` derived from the input."""
        derived = copy.copy(self)
        derived._rows = rows
        return derived

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the named running sums and maxima per key, including the current row."""

        def build_scan_column(
            value: Column, agg_func: Callable[[str], Column]
        ) -> _ScanColumn:
            def aggregate_up_to(frame_end: int) -> Callable[[str, WindowSpec], Column]:
                frame = (Window.unboundedPreceding, frame_end)
                return lambda name, window: agg_func(name).over(
                    window.rowsBetween(*frame)
                )

            return _ScanColumn(
                value,
                agg_func,
                carry=aggregate_up_to(-1),
                result=aggregate_up_to(Window.currentRow),
            )

        scans = {
            name: build_scan_column(value, F.sum)
            for name, value in (sums or {}).items()
        }
        scans |= {
            name: build_scan_column(value, F.max)
            for name, value in (maxima or {}).items()
        }
        return self._apply(scans, _BEFORE)

    def previous(self, **values: Column) -> DataFrame:
        """Add the named values from the previous row (lag), or null for a key's first row."""
        return self._neighbor(values, F.max_by, F.lag, _BEFORE)

    def following(self, **values: Column) -> DataFrame:
        """Add the named values from the next row (lead), or null for a key's last row."""
        return self._neighbor(values, F.min_by, F.lead, _AFTER)

    def _neighbor(
        self,
        values: Mapping[str, Column],
        boundary_agg: Callable,
        offset_func: Callable,
        carry_side: int,
    ) -> DataFrame:
        def get_boundary_value(name: str) -> Column:
            return boundary_agg(name, F.struct(*self._order))

        def shift(name: str, window: WindowSpec) -> Column:
            return offset_func(name).over(window)

        scans = {
            name: _ScanColumn(value, get_boundary_value, shift, shift)
            for name, value in values.items()
        }
        return self._apply(scans, carry_side)

    def _apply(self, scans: Mapping[str, _ScanColumn], carry_side: int) -> DataFrame:
        def build_results(window: WindowSpec) -> dict[str, Column]:
            return {name: scan.result(name, window) for name, scan in scans.items()}

        df = self._rows.withColumns({name: scan.value for name, scan in scans.items()})
        if self._slice is None:
            return df.withColumns(
                build_results(Window.partitionBy(self._key).orderBy(*self._order))
            )

        sliced_df = df.withColumns({_SLICE: self._slice, _SIDE: F.lit(_INSIDE)})
        cross_slice_window = Window.partitionBy(self._key).orderBy(_SLICE)
        carry_df = (
            sliced_df.filter(self._is_hot)
            .groupBy(self._key, _SLICE)
            .agg(*(scan.summary(name).alias(name) for name, scan in scans.items()))
            .withColumns(
                {
                    name: scan.carry(name, cross_slice_window)
                    for name, scan in scans.items()
                }
            )
            .withColumn(_SIDE, F.lit(carry_side))
        )
        slice_window = Window.partitionBy(self._key, _SLICE).orderBy(
            _SIDE, *self._order
        )
        return (
            sliced_df.unionByName(carry_df, allowMissingColumns=True)
            .withColumns(build_results(slice_window))
            .filter(F.col(_SIDE) == _INSIDE)
            .drop(_SLICE, _SIDE)
        )


def _compute_slice_ids(
    rows: DataFrame, is_hot: Column, order_cols: Sequence[str], num_slices: int
) -> list[Column]:
    """Return slice IDs that increase with `order_cols` and split the `is_hot` rows about evenly.

    If one value of the first column spans several slices, the next column splits it further.
    """
    column, *tie_breakers = order_cols
    percentiles = _array_literal(
        [i / num_slices for i in range(1, num_slices)], DoubleType()
    )
    bounds = (
        rows.filter(is_hot)
        .agg(F.percentile_approx(column, percentiles, 10 * num_slices))
        .first()[0]
    )
    if not bounds:
        return [F.lit(0)]
    slice_index = _count_at_most(
        sorted(set(bounds)), rows.schema[column].dataType, F.col(column)
    )
    slice_ids = [F.when(is_hot, slice_index).otherwise(MAX_SLICES)]
    ties = [bound for bound, count in Counter(bounds).items() if count > 1]
    if ties and tie_breakers:
        slice_ids += _compute_slice_ids(
            rows, is_hot & F.col(column).isin(ties), tie_breakers, num_slices
        )
    return slice_ids


def _count_at_most(bounds: Sequence, data_type: DataType, value: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""
    bounds_array = _array_literal(bounds, data_type)
    strides = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _array_literal(numbers: Sequence, element_type: DataType) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        ArrayType(element_type)
    )
