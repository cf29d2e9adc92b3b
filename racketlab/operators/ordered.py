"""Skew-safe running totals, row numbers and top-k per group."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from racketlab.runtime import materialise, parallelism

SLICE_COLUMN = "slice_no"

# Groups up to this size are not worth splitting, regardless of their share of the rows.
SMALL_GROUP_ROWS = 20_000


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    name: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in the column ``name``.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle as well, so a hot key shuffles at most ``k`` rows
    per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).where(F.col(name) <= k)


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window functions over groups sorted in ascending ``order``, without straggler tasks on skewed keys.

    A standard window processes each group in one task, which is fine unless a group exceeds the average partition
    size. In that case the rows are range-partitioned by keys and order, splitting the group into consecutive slices.
    Windows then run within each slice, and values needed from the group's other slices are joined back. Only groups
    that cross a partition boundary have multiple slices, so that side of the join has at most two rows per partition
    and is safe to broadcast. Keys must not be null. If ``keys`` is empty, all rows form one group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_like: DataFrame | None = None,
    ) -> Self:
        """Create a window over ``rows``, range-partitioning them if a group is skewed or there are no keys.

        Pass ``sized_like`` to check for skew without computing ``rows``. Its groups must be at least as large.
        """
        if keys and sized_like is None:
            rows = sized_like = materialise(rows)
        is_sliced = not keys or _has_skewed_group(sized_like, keys)
        if is_sliced:
            # Range boundaries are sampled, so checkpoint to give every downstream read the same slices.
            rows = materialise(
                rows.repartitionByRange(*keys, *order).withColumn(
                    SLICE_COLUMN, F.spark_partition_id()
                )
            )
        return cls(rows, keys, order, is_sliced)

    def where(self, condition: Column) -> Self:
        filtered = self.rows.where(condition)
        return replace(
            self, rows=materialise(filtered) if self.is_sliced else filtered
        )  # Slices are read twice.

    def numbered(self, name: str) -> Self:
        """Add the 1-based row number as ``name`` and the group size as ``<name>_overall``."""
        return self.running(sums={name: F.lit(1)})

    def ranked(self, name: str) -> Self:
        """Add the 1-based rank, with gaps, as ``name``. Ties fall in the same slice and so get the same rank."""
        offset_column = f"{name}_before_slice"
        preceding_slices = self._slices_of_group().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._across_slices(
            [F.count("*").alias(name)],
            {offset_column: F.sum(name).over(preceding_slices)},
            {
                name: _add_offset(
                    F.rank().over(self._rows_of_slice()).cast("bigint"),
                    F.col(offset_column),
                )
            },
        )

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> Self:
        """Add running sums and maxima that include the current row, and each group aggregate as ``<name>_overall``."""
        measures = [
            (name, value, F.sum, _add_offset) for name, value in (sums or {}).items()
        ]
        measures += [
            (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
        ]
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        running_window = self._rows_of_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = self._rows_of_slice().rowsBetween(*unbounded_frame)
        preceding_slices = self._slices_of_group().rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_slices = self._slices_of_group().rowsBetween(*unbounded_frame)

        slice_aggs, cross_slice, outputs = [], {}, {}
        for name, value, aggregate, combine in measures:
            offset_column = f"{name}_before_slice"
            overall_column = f"{name}_of_slices"
            slice_aggs.append(aggregate(value).alias(name))
            cross_slice[offset_column] = aggregate(name).over(preceding_slices)
            cross_slice[overall_column] = aggregate(name).over(all_slices)
            outputs[name] = combine(
                aggregate(value).over(running_window), F.col(offset_column)
            )
            outputs[f"{name}_overall"] = F.coalesce(
                overall_column, aggregate(value).over(slice_window)
            )
        return self._across_slices(slice_aggs, cross_slice, outputs)

    def with_next(self, *columns: str) -> Self:
        """Add each column's lead value as ``next_<column>``, null on a group's last row. Inputs must be non-null."""
        sort_key = F.struct(*self.order) if len(self.order) > 1 else self.order[0]
        slice_aggs, cross_slice, outputs = [], {}, {}
        for name in columns:
            next_slice_column = f"{name}_after_slice"
            slice_aggs.append(F.min_by(name, sort_key).alias(name))
            cross_slice[next_slice_column] = F.lead(name).over(self._slices_of_group())
            outputs[f"next_{name}"] = F.coalesce(
                F.lead(name).over(self._rows_of_slice()), next_slice_column
            )
        return self._across_slices(slice_aggs, cross_slice, outputs)

    def _slice_key(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN] if self.is_sliced else list(self.keys)

    def _rows_of_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key()).orderBy(*self.order)

    def _slices_of_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _across_slices(
        self,
        slice_aggs: list[Column],
        cross_slice: dict[str, Column],
        outputs: dict[str, Column],
    ) -> Self:
        """Aggregate each slice, derive the temporary ``cross_slice`` columns, and use them to add ``outputs``."""
        if self.is_sliced:
            boundary_slices = (
                self.rows.groupBy(*self._slice_key())
                .agg(*slice_aggs)
                .withColumns(
                    {
                        **cross_slice,
                        "n_slices": F.count("*").over(Window.partitionBy(*self.keys)),
                    }
                )
                .where("n_slices > 1")
                .select(*self._slice_key(), *cross_slice)
            )
            rows = self.rows.join(
                F.broadcast(boundary_slices), self._slice_key(), "left"
            )
        else:
            rows = self.rows.withColumns(dict.fromkeys(cross_slice, F.lit(None)))
        return replace(self, rows=rows.withColumns(outputs).drop(*cross_slice))


def _has_skewed_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    group_sizes = rows.groupBy(*keys).count()
    max_group_size, total_rows = group_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    return max_group_size > max(
        SMALL_GROUP_ROWS, total_rows / parallelism(rows.sparkSession)
    )


def _add_offset(value: Column, offset: Column) -> Column:
    return value + F.coalesce(offset, F.lit(0))
