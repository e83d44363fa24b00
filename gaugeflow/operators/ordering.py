"""Skew-safe ordering, ranking and window operations within groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.joins import join_on
from gaugeflow.session import get_shuffle_partitions
from gaugeflow.sources.folders import materialize

# A group up to this size is never worth splitting across partitions.
SMALL_GROUP_ROWS = 200_000

_BUCKETS_PER_TASK = 16
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def greatest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per group by the `order` columns, with nulls sorting lowest.

    Partial aggregation means each task shuffles only one row per group.
    """
    return _one_per_group(rows, keys, order, F.max)


def min_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per group by the `order` columns, with nulls sorting lowest."""
    return _one_per_group(rows, keys, order, F.min)


def _one_per_group(rows: DataFrame, keys, order, agg_func) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_columns)).alias("_row")
    )
    return aggregated_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def repartition_and_aggregate(
    rows: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by `keys` and apply `agg_func`, which must group by at least those keys.

    When partial aggregation removes few rows, this avoids the pre-shuffle sort and any later
    shuffle on the keys. Rows are counted first to detect skew. Hot keys skip the repartition, so
    the regular aggregation pre-aggregates them and distributes them across tasks.
    """
    is_hot = SkewSafeWindow(keys, []).in_hot_group(rows)
    return agg_func(rows.filter(~is_hot).repartition(*keys)).unionByName(
        agg_func(rows.filter(is_hot))
    )


def top_rows(
    rows: DataFrame, order: Sequence[Column | str], count: int, rank_column: str
) -> DataFrame:
    """Return the first `count` rows by `order`, with a 1-based `rank_column` prepended."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(row_number.alias(rank_column), "*")


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window functions that handle skew by splitting hot keys across partitions.

    `apply` adds each row's 1-based `position` within its group and the `group_size`. For each
    column in `carry`, it also adds `previous_` (lag), `next_` (lead) and `first_` columns.

    Attributes:
        keys: Columns to partition by. If empty, the whole table is a single group.
        order: SQL expressions to sort by, ascending with nulls first. Rows that tie on all of
            them must be interchangeable.
        carry: Columns to compute lag, lead and first values for.
        weight: SQL expression for the number of positions a row occupies. Must be at least 1.
        distinct: Whether to deduplicate the rows first.
    """

    keys: Sequence[str]
    order: Sequence[str]
    carry: Sequence[str] = ()
    weight: str = "1"
    distinct: bool = False

    def apply(self, rows: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
        """Add the window columns, range-partitioning hot keys and windowing the rest directly.

        Hot keys are detected by counting rows. If `rows` is expensive to compute, pass `sizes`:
        any cheap DataFrame with the keys and a `count` that sums to at least each group's size.
        """
        # The salt that separates duplicate rows must be deterministic across task retries.
        salt = F.spark_partition_id()
        if sizes is not None:
            if not self._hot_buckets(sizes):
                return self._whole_groups(rows)
            rows = materialize(rows)
            salt = F.monotonically_increasing_id()
        hot_buckets = self._hot_buckets(rows.withColumn("count", F.lit(1)))
        if not hot_buckets:
            return self._whole_groups(rows)
        is_hot = F.expr(f"{self._bucket(rows)} IN ({', '.join(map(str, hot_buckets))})")
        return self._whole_groups(rows.filter(~is_hot)).unionByName(
            self._sliced_groups(rows.filter(is_hot), salt)
        )

    def in_hot_group(self, rows: DataFrame) -> Column:
        """Return a predicate matching hot keys and any other keys in the same hash buckets."""
        hot_buckets = self._hot_buckets(rows.withColumn("count", F.lit(1)))
        return F.expr(self._bucket(rows)).isin(hot_buckets)

    def _bucket(self, rows: DataFrame) -> str:
        num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        return f"pmod(xxhash64({', '.join(self.keys) or 0}), {num_buckets})"

    def _hot_buckets(self, sizes: DataFrame) -> list[int]:
        """Return the hash buckets larger than `SMALL_GROUP_ROWS` and half an average partition.

        Counting a fixed number of buckets keeps the shuffle and the collect small, regardless of
        key cardinality.
        """
        bucket_counts = dict(
            sizes.groupBy(F.expr(self._bucket(sizes))).sum("count").collect()
        )
        avg_partition_rows = sum(bucket_counts.values()) / get_shuffle_partitions(
            sizes.sparkSession
        )
        skew_threshold = max(SMALL_GROUP_ROWS, avg_partition_rows / 2)
        return [
            bucket for bucket, count in bucket_counts.items() if count > skew_threshold
        ]

    def _whole_groups(self, rows: DataFrame) -> DataFrame:
        if self.distinct:
            rows = (rows.repartition(*self.keys) if self.keys else rows).distinct()
        return self._windowed(rows, self.keys)

    def _windowed(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        partition_clause = _partition_by(keys)
        window_spec = f"{partition_clause} ORDER BY {', '.join(self.order)}"
        running_total = (
            f"sum({self.weight}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        )
        return rows.selectExpr(
            "*",
            f"{running_total} - ({self.weight}) + 1 AS position",
            f"sum({self.weight}) OVER ({window_spec} {_ALL_ROWS}) AS group_size",
            *(
                f"lag({name}) OVER ({window_spec}) AS previous_{name}"
                for name in self.carry
            ),
            *(
                f"lead({name}) OVER ({window_spec}) AS next_{name}"
                for name in self.carry
            ),
            *(
                f"first({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS first_{name}"
                for name in self.carry
            ),
        )

    def _sliced_groups(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Range-partition the rows, window each partition, and correct across the boundaries."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        rows = rows.distinct() if self.distinct else rows
        partitioned_df = rows.withColumn("_slice", salt).repartitionByRange(
            num_partitions, *self.keys, *map(F.expr, self.order), "_slice"
        )
        # Range boundaries are sampled, so materialize to give both uses the same partitioning.
        materialized_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        partition_keys = [*self.keys, "_slice"]
        windowed_df = self._windowed(
            materialized_df.repartitionById(num_partitions, "_slice"), partition_keys
        )
        # Each boundary splits at most one group, so the broadcast has under two rows per partition.
        joined_df = join_on(
            windowed_df,
            F.broadcast(self._seams(materialized_df)),
            partition_keys,
            "left",
        )
        is_first = "position = 1"
        is_last = f"position + ({self.weight}) > group_size"
        return joined_df.selectExpr(
            *rows.columns,
            "position + coalesce(_rows_before, 0) AS position",
            "coalesce(_all_rows, group_size) AS group_size",
            *(
                f"if({is_first}, _before.{c}, previous_{c}) AS previous_{c}"
                for c in self.carry
            ),
            *(f"if({is_last}, _after.{c}, next_{c}) AS next_{c}" for c in self.carry),
            *(f"nvl2(_first, _first.{c}, first_{c}) AS first_{c}" for c in self.carry),
        )

    def _seams(self, partitioned_df: DataFrame) -> DataFrame:
        """Return row offsets and boundary values for each partition of a group that was split."""
        carry_struct = f"struct({', '.join(self.carry)})"
        order_struct = f"struct({', '.join(self.order)})"
        boundaries_df = partitioned_df.groupBy(*self.keys, "_slice").agg(
            F.expr(f"sum({self.weight}) AS _rows"),
            F.expr(
                f"min_by({carry_struct}, {order_struct})"
                if self.carry
                else carry_struct
            ).alias("_head"),
            F.expr(
                f"max_by({carry_struct}, {order_struct})"
                if self.carry
                else carry_struct
            ).alias("_tail"),
        )
        window_spec = f"{_partition_by(self.keys)} ORDER BY _slice"
        return boundaries_df.selectExpr(
            *self.keys,
            "_slice",
            "_rows",
            f"sum(_rows) OVER ({window_spec}) - _rows AS _rows_before",
            f"sum(_rows) OVER ({window_spec} {_ALL_ROWS}) AS _all_rows",
            f"lag(_tail) OVER ({window_spec}) AS _before",
            f"lead(_head) OVER ({window_spec}) AS _after",
            f"first(_head) OVER ({window_spec}) AS _first",
        ).filter("_rows < _all_rows")


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
