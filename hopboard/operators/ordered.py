"""Running aggregates and as-of joins over groups that may be too large for one task."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from hopboard.operators.skew import (
    SAMPLE_SEED,
    map_hot_keys,
    find_hot_keys,
    is_hot_key,
    hash_keys,
    stable_row_hash,
)

SAMPLES_PER_SLICE = 16

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def with_slice_number(
    rows: DataFrame,
    sort_key: Column,
    boundaries: Column,
    num_boundaries: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of sorted ``boundaries`` at or before each row's ``sort_key``, by binary search."""
    rows = rows.withColumns({"_position": sort_key, output_col: lit(0)})
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = col(output_col) + (1 << bit)
        reaches_boundary = get(boundaries, candidate - 1) <= col("_position")
        rows = rows.withColumn(
            output_col, when(reaches_boundary, candidate).otherwise(col(output_col))
        )
    return rows.drop("_position")


class SkewAwareWindow:
    """An ordered window whose aggregates distribute hot groups across multiple tasks.

    Hot groups are range-partitioned into slices at boundaries sampled from ``rows``. Each slice runs
    its own window, seeded with the totals of the preceding slices. Without hot groups this is a plain
    window function. An instance can be reused for any DataFrame with the key and order columns; within
    a group, the order columns must uniquely identify every row that contributes a value. Disable
    ``split_hot_keys`` if the data is already known to have no hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        split_hot_keys: bool = True,
    ):
        self._keys, self._order = list(keys), list(order)
        self._position = struct(hash_keys(keys).alias("_group"), *order)
        self._hot = find_hot_keys(rows, keys) if split_hot_keys else []
        self._cuts, self._cut_groups = array(), []
        if self._hot:
            self._choose_cuts(rows)

    def preceding(
        self,
        rows: DataFrame,
        with_duplicates: DataFrame | None = None,
        **aggregates: AggregateSpec,
    ) -> DataFrame:
        """Add each named aggregate over the group's preceding rows, or null if there are none.

        Duplicates do not affect a minimum or maximum. For those aggregates, passing the rows from before
        deduplication as ``with_duplicates`` avoids deduplicating a second time for the slice totals.
        """
        return self._fold(
            rows,
            rows if with_duplicates is None else with_duplicates,
            aggregates,
            backward=True,
        )

    def following(self, rows: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add each named aggregate over the group's following rows, or null if there are none."""
        return self._fold(rows, rows, aggregates, backward=False)

    def running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each named value within the group, including the current row."""
        preceding_cols = {name: f"_{name}_before" for name in values}
        rows = self.preceding(
            rows,
            **{preceding_cols[name]: (F.sum, value) for name, value in values.items()},
        )
        sums = {
            name: coalesce(preceding_cols[name], lit(0)) + value
            for name, value in values.items()
        }
        return rows.withColumns(sums).drop(*preceding_cols.values())

    def _choose_cuts(self, rows: DataFrame) -> None:
        target_sample_size = SAMPLES_PER_SLICE * sum(key.lanes for key in self._hot)
        fraction = min(1.0, target_sample_size / sum(key.rows for key in self._hot))
        sort_keys = rows.filter(is_hot_key(self._hot, self._keys)).select(
            self._position.alias("position")
        )
        sample = (
            sort_keys.sample(fraction, SAMPLE_SEED)
            .orderBy("position")
            .limit(2 * target_sample_size)
        )
        # JSON turns thousands of structs into one array literal without a JVM call for each.
        json_samples = [row[0] for row in sample.select(to_json("position")).collect()]
        stride = max(1, SAMPLES_PER_SLICE * len(json_samples) // target_sample_size)
        boundaries = json_samples[stride::stride]
        sort_key_type = sort_keys.schema[0].dataType.toNullable()
        self._position = self._position.cast(sort_key_type)
        self._cuts = from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(sort_key_type)
        )
        self._cut_groups = [json.loads(boundary)["_group"] for boundary in boundaries]

    def _fold(
        self,
        rows: DataFrame,
        seed_source: DataFrame,
        aggregates: dict[str, AggregateSpec],
        backward: bool,
    ) -> DataFrame:
        columns = rows.columns
        values = {f"_{name}": value for name, (_, value) in aggregates.items()}
        rows = rows.withColumns(values)
        partition_cols = self._keys
        is_data_row = lit(True)
        order = [asc(name) if backward else desc(name) for name in self._order]
        if self._cut_groups:
            seeds = self._seeds(seed_source.withColumns(values), aggregates, backward)
            rows = (
                self._with_slice(rows)
                .withColumn("_real", is_data_row)
                .unionByName(seeds, allowMissingColumns=True)
            )
            partition_cols = [*partition_cols, "_slice"]
            is_data_row = col("_real")
            order = [is_data_row.asc_nulls_first(), *order]

        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        results = {
            name: agg_func(f"_{name}").over(window)
            for name, (agg_func, _) in aggregates.items()
        }
        return (
            rows.withColumns(results).filter(is_data_row).select(*columns, *aggregates)
        )

    def _seeds(
        self, rows: DataFrame, aggregates: dict[str, AggregateSpec], backward: bool
    ) -> DataFrame:
        """Return one seed row per slice of a hot group, with the total of the slices before it in window order.

        A slice's running total is carried forward up to and including the next slice that contributes a value.
        """
        agg_funcs = {f"_{name}": agg_func for name, (agg_func, _) in aggregates.items()}
        is_contributing = is_hot_key(self._hot, self._keys) & reduce(
            or_, map(isnotnull, agg_funcs)
        )
        slice_totals = (
            self._with_slice(rows.filter(is_contributing))
            .groupBy(*self._keys, "_slice")
            .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        )
        step, bisect_func = (1, bisect_right) if backward else (-1, bisect_left)
        slice_window = Window.partitionBy(hash_keys(self._keys), *self._keys).orderBy(
            step * col("_slice")
        )
        end_slice = map_hot_keys(
            self._hot,
            self._keys,
            [bisect_func(self._cut_groups, key.hash) + step for key in self._hot],
        )
        target_slices = sequence(
            col("_slice") + step, coalesce(lead("_slice").over(slice_window), end_slice)
        )
        running_totals = {
            name: agg_func(name).over(slice_window)
            for name, agg_func in agg_funcs.items()
        }
        return slice_totals.withColumns(
            {**running_totals, "_slice": target_slices}
        ).withColumn("_slice", explode("_slice"))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        # Sort keys start with the group's hash, so no boundary falls inside a non-hot group.
        return with_slice_number(
            rows, self._position, self._cuts, len(self._cut_groups), "_slice"
        )


def join_asof(
    events: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    before_col: str,
    after_col: str | None = None,
) -> DataFrame:
    """Add to each event the maximum of ``before_col`` among its key's versions at or before its ``time_col``.

    If ``after_col`` is given, also add the minimum of that column among the strictly later versions.
    The values are usually structs whose leading fields determine version precedence; unmatched events get
    null. Both sides are unioned and sorted, so an event is never joined with every version of its key.
    """
    agg_funcs = {before_col: F.max, **({after_col: F.min} if after_col else {})}
    deduped_versions = versions.groupBy(join_key, time_col).agg(
        *[agg_func(name).alias(f"_own_{name}") for name, agg_func in agg_funcs.items()]
    )
    # Versions have a null tie-breaker, which sorts them before events with the same timestamp.
    events_with_tiebreaker = events.withColumn("_tie", stable_row_hash(events))
    window = SkewAwareWindow(
        events_with_tiebreaker.unionByName(versions, allowMissingColumns=True),
        [join_key],
        [time_col, "_tie"],
    )
    merged = events_with_tiebreaker.unionByName(
        deduped_versions, allowMissingColumns=True
    )
    merged = window.preceding(
        merged, **{before_col: (F.max, col(f"_own_{before_col}"))}
    )
    if after_col:
        merged = window.following(
            merged, **{after_col: (F.min, col(f"_own_{after_col}"))}
        )
    return merged.filter(isnotnull("_tie")).select(*events.columns, *agg_funcs)
