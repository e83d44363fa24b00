"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import get_shuffle_partitions
from gaugeflow.sources.folders import materialize

# Maximum output rows for one join key before `skew_join` splits it across tasks.
PAIRS_PER_TASK = 200_000

_MAX_IN_LIST_SIZE = 1_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how="inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of each join key.

    There is no broadcast hint: Spark broadcasts `right` only if it estimates it to be small.
    Otherwise both sides are shuffled, because no aggregation is partitioned by null-safe keys.
    That plan shape lets adaptive query execution split a hot key.
    """
    renamed = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    condition = F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys))
    return left.join(renamed, condition, how).drop(*(f"_other_{key}" for key in keys))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to balance its output as well as its input.

    `key_counts` holds the join keys with their `left_rows` and `right_rows`. Each hot key is split
    into a grid of tiles. A left row is replicated across one grid row and a right row across one
    grid column, so each pair matches in exactly one tile. Every other key uses a single tile.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    output_columns = [*left.columns, *right.drop(*keys).columns]
    num_pairs = F.col("left_rows").cast("double") * F.col("right_rows")
    hot_keys = key_counts.filter(num_pairs > PAIRS_PER_TASK)
    if not hot_keys.isEmpty():
        num_tiles = F.least(
            F.ceil(num_pairs / PAIRS_PER_TASK), F.lit(4 * num_partitions)
        )
        grid_rows = F.least(
            num_tiles, F.ceil(F.sqrt(num_tiles * F.expr("left_rows / right_rows")))
        )
        grids = materialize_fn(
            hot_keys.select(
                *keys,
                grid_rows.alias("_rows"),
                F.ceil(num_tiles / grid_rows).alias("_columns"),
            )
        )
        # Duplicate rows get distinct ids. Materialize them so that task retries see the same ids.
        row_id = F.monotonically_increasing_id()
        left = _salt_and_replicate(
            materialize_fn(left.withColumn("_row", row_id)),
            grids,
            keys,
            "_row",
            "_column",
        )
        right = _salt_and_replicate(
            materialize_fn(right.withColumn("_column", row_id)),
            grids,
            keys,
            "_column",
            "_row",
        )
        keys = [*keys, "_row", "_column"]

    # The key type must be identical on both sides, or the join would cast it and shuffle again.
    tile_key = (
        F.struct(*keys).cast(left.select(*keys).schema.simpleString()).alias("_tile")
    )
    # Fix the partition count, or AQE would coalesce tiles with small input but large output.
    left_partitioned, right_partitioned = (
        side.select(tile_key, *side.drop(*keys).columns).repartition(
            num_partitions, "_tile"
        )
        for side in (left, right)
    )
    return (
        left_partitioned.join(right_partitioned.hint("merge"), "_tile")
        .select("_tile.*", "*")
        .select(*output_columns)
    )


def build_pushdown_filter(column: str, values: DataFrame) -> Column:
    """Build a pushdown predicate to apply before a join with the single-column `values`.

    It keeps every row that could match under null-safe equality. If there are too many values for
    an IN list, it keeps all rows.
    """
    key_values = [row[0] for row in values.take(_MAX_IN_LIST_SIZE + 1)]
    if len(key_values) > _MAX_IN_LIST_SIZE:
        return F.lit(True)
    in_list = F.col(column).isin(sorted(set(key_values) - {None}))
    return in_list | F.isnull(column) if None in key_values else in_list


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt each row by its id on its key grid's `salt_axis` and replicate along `replica_axis`."""
    return join_on(df, grids, keys, "left").selectExpr(
        *df.drop(salt_axis).columns,
        f"pmod(xxhash64({salt_axis}), coalesce({salt_axis}s, 1)) AS {salt_axis}",
        f"explode(sequence(0L, coalesce({replica_axis}s, 1) - 1)) AS {replica_axis}",
    )
