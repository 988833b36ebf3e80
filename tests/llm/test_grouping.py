"""Tests that salted joins, tiling and connected components return complete results without partition skew."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import parametrize_concurrently, settings
from turnout.llm import components
from turnout.llm.batches import rebatch
from turnout.llm.components import connected_components
from turnout.llm.skew import salted_join
from turnout.llm.tiles import TILE_KEYS, build_self_join_tiles, build_probe_tiles
from turnout.sources.tables import create_local_table, write_table

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_member_and_probe_ids(tiles_df):
    """Return the member ids and probe ids for each tile."""
    id_lists = [
        F.collect_list(F.when(F.col("is_probe") == is_probe, F.col("id")))
        for is_probe in (False, True)
    ]
    return [row[-2:] for row in tiles_df.groupBy(*TILE_KEYS).agg(*id_lists).collect()]


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    counts_df = skewed_df.dropna().groupBy("key").agg(F.count("*").alias("n_rows"))
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        joined_df = salted_join(skewed_df, counts_df, ["key"], ["id"], "left")
        rows = joined_df.select("n_rows", F.spark_partition_id()).collect()
    assert Counter(n_rows for n_rows, _ in rows) == {3000: 3000, 1: 3000, None: 3000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2200


def test_self_join_tiles_are_bounded_and_cover_each_bucket_pair_once(spark):
    bucketed_df = spark.range(130).selectExpr(
        "id", "if(id < 100, 0, id div 2) AS bucket"
    )
    tiles = get_member_and_probe_ids(build_self_join_tiles(bucketed_df, capacity=10))
    pair_counts = Counter()
    for members, probes in tiles:
        pair_counts.update(
            map(
                frozenset,
                product(members, probes) if probes else combinations(members, 2),
            )
        )
    assert len(pair_counts) == sum(pair_counts.values()) == 100 * 99 // 2 + 15
    assert max(len(side) for tile in tiles for side in tile) <= 20


def test_probe_tiles_are_bounded_and_cover_each_member_probe_pair_once(spark):
    bucketed_df = spark.range(160).selectExpr(
        "id", "if(id < 150, 0, id) AS bucket", "id % 3 = 0 AS is_probe"
    )
    tiles = get_member_and_probe_ids(build_probe_tiles(bucketed_df, capacity=10))
    pair_counts = Counter(
        pair for members, probes in tiles for pair in product(members, probes)
    )
    assert len(pair_counts) == sum(pair_counts.values()) == 100 * 50
    assert max(len(side) for tile in tiles for side in tile) <= 20


def test_rebatch_yields_fixed_size_blocks_from_uneven_batches():
    batches = [
        pa.record_batch({"n": range(start, end)})
        for start, end in pairwise([0, 1, 3, 14, 16, 18])
    ]
    blocks = [block["n"].to_pylist() for block in rebatch(batches, 4)]
    assert blocks == [
        list(range(start, min(start + 4, 18))) for start in range(0, 18, 4)
    ]
    assert [len(block) for block in rebatch(batches, 9)] == [9, 9]


@parametrize_concurrently("block_edges", [components.BLOCK_EDGES, 60, 1])
def test_connected_components_on_path_star_and_random_graphs(spark, block_edges):
    rng = random.Random(3)
    edges = [
        *pairwise(range(200)),
        *((700, leaf) for leaf in range(500, 600)),
        *((rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)),
        (2**63 - 1, -(2**63)),
    ]
    pairs = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    expected = plain.find_components(
        {node: node for pair in pairs for node in pair},
        lambda *edge: set(edge) in pairs,
    )
    result_df = connected_components(
        create_local_table(spark, edges * 2, "id long, other long"), block_edges
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (node, min_id) for node, (min_id, _) in expected.items()
    )
    estimated_bytes = (
        result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert len(str(estimated_bytes)) < 20


def test_large_component_stays_distributed_at_every_step(spark, monkeypatch):
    max_partition_sizes = []

    def record_max_size(df):
        partitions_df = df.select(
            F.input_file_name().alias("file"), F.spark_partition_id().alias("task")
        )
        max_partition_sizes.append(
            partitions_df.groupBy("file", "task").count().agg(F.max("count")).first()[0]
            or 0
        )
        return df

    monkeypatch.setattr(
        components,
        "write_table",
        lambda df, path: record_max_size(write_table(df, path)),
    )
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        result_df = record_max_size(
            connected_components(
                spark.range(1, 8001).selectExpr("id", "8000L AS other"), 1000
            )
        )
    assert result_df.groupBy("component_id").count().collect() == [(1, 8000)]
    assert max(max_partition_sizes) < 2500
