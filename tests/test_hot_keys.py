"""Test hot key mitigations, lowering size thresholds to trigger them on small datasets."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import covariation, joins, regions
from gaugeflow.operators.graph import connected_components
from gaugeflow.session import session_settings
from gaugeflow.sources.folders import materialize
from tests.compare import assert_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_aqe_splits_skewed_join_with_aggregate(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, NO_BROADCAST | skew_settings):
        joined_df = joins.join_on(df, df.groupBy("key").count(), ["key"])
        result = (
            joined_df.groupBy("key")
            .agg(F.expr("sum(x + count) AS total"))
            .groupBy()
            .max("total")
        )
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_match_brute_force(spark, links_per_task):
    rng = random.Random(2)
    names = [f"n{i}" for i in rng.sample(range(1000), 400)]
    chain_edges = list(zip(names[:120], names[1:120]))
    star_edges = [(names[130], n) for n in names[130:200]]
    edges = (
        chain_edges
        + star_edges
        + [tuple(rng.choices(names[200:], k=2)) for _ in range(120)]
    )
    components = {name: {name} for name in names}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    nodes_df = spark.createDataFrame([(name,) for name in names], "name string")
    edges_df = spark.createDataFrame(edges, "a string, b string")
    result = connected_components(nodes_df, "name", edges_df, links_per_task)
    assert_rows(result, [(name, min(components[name])) for name in names])


def test_block_correlations_match_pairwise_numpy():
    rng = np.random.default_rng(3)
    flows = rng.random((12, 80)) + np.sin(np.arange(80))
    flows[0] = 5
    flows[1] = 1e9 + flows[1] * 1e-3
    flows[2] = np.where(np.arange(80) < 40, 0, flows[2])
    flows[3, 79] = 1e12
    flows[rng.random(flows.shape) < 0.2] = np.nan
    flows[4, 40:] = flows[5, :70] = np.nan

    expected = np.full((12, 12), np.nan)
    for i, j in itertools.product(range(12), repeat=2):
        overlap_mask = ~np.isnan(flows[i] + flows[j])
        x = flows[i, overlap_mask]
        y = flows[j, overlap_mask]
        if len(x) >= 15 and min(np.ptp(x), np.ptp(y)) > 1e-9:
            expected[i, j] = np.corrcoef(x, y)[0, 1]
    actual = covariation.pairwise_correlations(flows, flows, 15)
    np.testing.assert_allclose(actual, expected, atol=1e-7)
