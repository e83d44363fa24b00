"""Find groups of gauges with correlated discharge within a county.

An exact result requires comparing every pair of gauges in a county, but the pairs are never
materialized as rows. Each county is split into blocks of gauges. Each task takes a pair of blocks
(a tile), correlates them by matrix multiplication, and returns one row per gauge.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.codes import CONSTANT_RANGE_TOLERANCE
from gaugeflow.operators.graph import connected_components, local_connected_components
from gaugeflow.operators.joins import join_on
from gaugeflow.operators.sites import site_counties
from gaugeflow.schemas import SITE_ID
from gaugeflow.sources.folders import materialize

SITES_PER_BLOCK = 400

_COUNTY_KEYS = ("state_name", "county_name")

# Catastrophic cancellation makes a variance below this fraction of its sum of squares unreliable.
_CANCELLATION_TOLERANCE = 1e-6


def find_correlated_groups(
    site_days: DataFrame,
    sites: DataFrame,
    min_correlation: float = 0.9,
    min_shared_days: int = 60,
) -> DataFrame:
    """Return the group, direct link count and highest correlation of each site with discharge.

    Two sites in a county are linked if their Pearson correlation is at least `min_correlation`.
    They must overlap on at least `min_shared_days` days, over which neither is constant.
    """
    site_series = materialize(
        site_days.where("discharge IS NOT NULL")
        .repartition(SITE_ID)
        .groupBy(SITE_ID)
        .agg(F.expr("collect_list(struct(unix_date(day) AS day, discharge)) AS record"))
        .select(SITE_ID, "record.day", "record.discharge")
    )
    eligible_series = site_series.where(f"size(day) >= {min_shared_days}")
    candidates = eligible_series.join(site_counties(sites), SITE_ID)
    block_counts = candidates.groupBy(*_COUNTY_KEYS).agg(
        F.expr(f"ceil(count(*) / {SITES_PER_BLOCK}) AS blocks")
    )
    tiles = (
        join_on(candidates, block_counts, _COUNTY_KEYS)
        .withColumn("block", F.expr(f"pmod(xxhash64({SITE_ID}), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy(*_COUNTY_KEYS, "low", "high")
    )
    tile_results = materialize(
        tiles.applyInPandas(
            lambda tile: _correlate_blocks(tile, min_correlation, min_shared_days),
            f"{SITE_ID} string, anchor string, links bigint, best double",
        )
    )
    site_stats = (
        tile_results.drop("anchor")
        .union(site_series.selectExpr(SITE_ID, "0L", "double(NULL)"))
        .groupBy(SITE_ID)
        .agg(F.expr("sum(links) AS links"), F.expr("max(best) AS best_correlation"))
    )
    components = connected_components(
        site_stats, SITE_ID, tile_results.select(SITE_ID, "anchor")
    )
    return join_on(
        components, components.groupBy("group_id").count(), ["group_id"]
    ).selectExpr(
        SITE_ID, "group_id", "count AS group_sites", "links", "best_correlation"
    )


def _correlate_blocks(
    tile: pd.DataFrame, min_correlation: float, min_days: int
) -> pd.DataFrame:
    """Return each site's link count, best correlation and component root (`anchor`) in a tile."""
    days, col_indices = np.unique(
        np.concatenate(tile["day"].to_list()), return_inverse=True
    )
    discharge = np.full((len(tile), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(tile)), tile["day"].map(len))
    discharge[row_indices, col_indices] = np.concatenate(tile["discharge"].to_list())

    left, right = (
        np.flatnonzero(tile["block"] == tile[side]) for side in ("low", "high")
    )
    correlations = np.full((len(tile), len(tile)), np.nan)
    correlations[np.ix_(left, right)] = pairwise_correlations(
        discharge[left], discharge[right], min_days
    )
    correlations = np.fmax(correlations, correlations.T)
    np.fill_diagonal(correlations, np.nan)

    adjacency = correlations >= min_correlation
    site_ids = tile[SITE_ID].to_numpy()
    return pd.DataFrame(
        {
            SITE_ID: site_ids,
            "anchor": site_ids[
                local_connected_components(len(site_ids), *np.nonzero(adjacency))
            ],
            "links": adjacency.sum(axis=1),
            "best": np.fmax.reduce(correlations, axis=1),
        }
    )


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> np.ndarray:
    """Correlate each left row with each right row over the columns where neither is NaN.

    The result is NaN if a pair shares fewer than `min_days` columns or either side is constant.
    """
    with np.errstate(all="ignore"):
        has_x = (~np.isnan(left)).astype(float)
        has_y = (~np.isnan(right)).astype(float)
        x = _centre_rows(left, has_x > 0)
        y = _centre_rows(right, has_y > 0)
        num_shared = has_x @ has_y.T
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        sum_sq_x = (x * x) @ has_y.T
        sum_sq_y = has_x @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / num_shared
        sq_dev_y = sum_sq_y - sum_y**2 / num_shared
        result = (x @ y.T - sum_x * sum_y / num_shared) / np.sqrt(sq_dev_x * sq_dev_y)

        abs_tolerance = num_shared * CONSTANT_RANGE_TOLERANCE**2
        is_stable = (sq_dev_x > _CANCELLATION_TOLERANCE * sum_sq_x + abs_tolerance) & (
            sq_dev_y > _CANCELLATION_TOLERANCE * sum_sq_y + abs_tolerance
        )
        needs_fallback = (num_shared >= min_days) & ~is_stable
        for row in np.flatnonzero(needs_fallback.any(axis=1)):
            result[row, needs_fallback[row]] = _stable_correlations(
                left[row], right[needs_fallback[row]]
            )
    return np.where(num_shared >= min_days, np.clip(result, -1, 1), np.nan)


def _centre_rows(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Mean-centre each row over its valid cells, and set the other cells to 0."""
    means = np.where(valid_mask, values, 0).sum(axis=1) / valid_mask.sum(axis=1)
    return np.where(valid_mask, values - means[:, None], 0)


def _stable_correlations(row: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Correlate one row with several, centring each pair on its shared days for stability.

    The result is NaN if either side is constant over those days.
    """
    is_shared = ~np.isnan(row + other_rows)
    ranges = [
        np.where(is_shared, side, -np.inf).max(axis=1)
        - np.where(is_shared, side, np.inf).min(axis=1)
        for side in (row, other_rows)
    ]
    x = _centre_rows(row, is_shared)
    y = _centre_rows(other_rows, is_shared)
    result = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(np.minimum(*ranges) > CONSTANT_RANGE_TOLERANCE, result, np.nan)
