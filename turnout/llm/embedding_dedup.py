"""Cluster near-duplicate embeddings using spherical-cap filters."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from turnout.llm import ragged, vectors
from turnout.llm.batches import Batches, Columns, map_batches, slice_by_rows
from turnout.llm.cap_filters import CapFilters
from turnout.llm.duplicates import (
    LINKS_SCHEMA,
    LinkAccumulator,
    deduplicate_by_digest,
    with_components,
)
from turnout.llm.sign_sketch import SignSketch
from turnout.llm.tiles import Tile, map_tiles, build_self_join_tiles
from turnout.operators.lookup import digest
from turnout.workspace import materialize, materialize_and_release

TILE_ROWS = 512
# Fraction of the miss rate budget allocated to the sketches. The filters get the rest.
SKETCH_SHARE = 0.01


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0.0001,
    rows_per_filter: int = 256,
    tile_rows: int = TILE_ROWS,
    sketch_bits: int = 128,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows by linking pairs whose ``embedding`` cosine similarity is at least ``threshold``.

    Vectors are deduplicated, list-decoded to all filters they pass, and self-joined on those filters.
    Candidate pairs are verified in double precision, so there are no false positives. Caps shrink as the
    table grows, to about ``rows_per_filter`` vectors each. Because a vector passes dozens of filters, a
    sketch of ``sketch_bits`` bits is shuffled first, and the full vector goes only to filters with another
    similar sketch. A pair exactly at the threshold is missed with overall probability ``miss_rate``;
    more similar pairs are missed far less often.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its own id).

    Rows without an id are never linked, nor are vectors that are null, zero, or contain a null or
    non-finite element. Shorter vectors are zero-padded. Repeated rows count as exact duplicates.
    Different vectors with the same id share that id's links. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    fingerprint = F.when(
        F.col("vector").isNotNull(), F.array(*digest("vector").values())
    )
    hashed_df = vectors.validate_embeddings(embeddings).withColumn(
        "digest", fingerprint
    )
    representatives = deduplicate_by_digest(hashed_df, "vector")
    n_rows, dimension = vectors.get_shape(representatives)
    cap_fraction = rows_per_filter / max(n_rows, 1)
    sketch_miss_rate = miss_rate * SKETCH_SHARE
    filters = CapFilters.design(
        dimension, cap_fraction, threshold, miss_rate - sketch_miss_rate, seed
    )
    sketch = SignSketch.design(
        filters.dimension, sketch_bits, threshold, sketch_miss_rate, seed
    )
    decoded_df = materialize(
        _with_filters_and_sketch(representatives.drop("digest"), filters, sketch)
    )

    bucketed_df = _prefilter_by_sketch(decoded_df, sketch, tile_rows).withColumn(
        "bucket", F.explode("filters")
    )
    links = map_tiles(
        build_self_join_tiles(bucketed_df, tile_rows),
        lambda tiles: _verify_candidates(tiles, dimension, threshold),
        LINKS_SCHEMA,
    )
    return with_components(hashed_df.drop("vector"), representatives, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.expr("id <=> component_id").alias("kept"),
    )


def _with_filters_and_sketch(
    df: DataFrame, filters: CapFilters, sketch: SignSketch
) -> DataFrame:
    """Add columns for the ``filters`` that each vector passes and for its ``sketch``."""

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_rows(batches, 4 * TILE_ROWS):
            unit_vectors = vectors.to_unit_vectors(batch["vector"], filters.dimension)
            filter_ids = ragged.to_lists(*filters.passed(unit_vectors))
            yield batch.append_column("filters", filter_ids).append_column(
                "sketch", sketch.of(unit_vectors)
            )

    new_fields = [
        StructField("filters", ArrayType(LongType())),
        StructField("sketch", BinaryType()),
    ]
    return map_batches(df, decode, StructType([*df.schema, *new_fields]))


def _prefilter_by_sketch(
    df: DataFrame, sketch: SignSketch, tile_rows: int
) -> DataFrame:
    """Restrict each row's ``filters`` to those containing another similar sketch, dropping rows with none."""

    def find_candidates(tiles: Iterable[Tile]) -> Iterator[Columns]:
        for members, probes in tiles:
            if members["down"][0] == members["across"][0]:
                yield members.filter(
                    sketch.alike(members["sketch"], members["sketch"]).sum(axis=1) > 1
                )
            elif len(probes):
                is_similar = sketch.alike(probes["sketch"], members["sketch"])
                yield members.filter(is_similar.any(axis=0))
                yield probes.filter(is_similar.any(axis=1))

    tiled_df = build_self_join_tiles(
        df.select("id", "sketch", F.explode("filters").alias("bucket")), tile_rows
    )
    candidates = map_tiles(
        tiled_df,
        lambda tiles: filter(len, find_candidates(tiles)),
        "id long, sketch binary, bucket long",
    )
    candidate_filters = candidates.groupBy("id", "sketch").agg(
        F.collect_set("bucket").alias("filters")
    )
    return materialize_and_release(
        df.drop("filters").join(candidate_filters, ["id", "sketch"]).drop("sketch")
    )


def _verify_candidates(
    tiles: Iterable[Tile], dimension: int, threshold: float
) -> Iterator[Columns]:
    for members, probes in tiles:
        member_vectors = vectors.to_scaled_matrix(members["vector"], dimension)
        if members["down"][0] == members["across"][0]:
            probes = members
            is_match = np.triu(
                vectors.cosine_similarities(member_vectors, member_vectors)
                >= threshold,
                1,
            )
        else:
            is_match = (
                vectors.cosine_similarities(
                    vectors.to_scaled_matrix(probes["vector"], dimension),
                    member_vectors,
                )
                >= threshold
            )
        probe_idx = np.flatnonzero(is_match.any(axis=1))
        member_idx = np.flatnonzero(is_match.any(axis=0))
        if not len(probe_idx):
            continue
        probes = probes.take(probe_idx)
        accumulator = LinkAccumulator(members)
        is_new_match = is_match[np.ix_(probe_idx, member_idx)] & ~_share_earlier_filter(
            probes, members.take(member_idx)
        )
        probe_ids = probes["id"].to_pylist()
        copy_counts = probes["n_copies"].to_pylist()
        for probe_id, n_copies, match_mask in zip(
            probe_ids, copy_counts, is_new_match, strict=True
        ):
            accumulator.add(probe_id, n_copies, member_idx[match_mask])
        if accumulator:
            yield accumulator.columns()


def _share_earlier_filter(
    probes: pa.RecordBatch, members: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of pairs that also share a lower-numbered filter, so each pair is counted only once."""
    sides = [ragged.from_lists(side["filters"]) for side in (probes, members)]
    shared_ids = np.intersect1d(*(filter_ids for filter_ids, _ in sides))
    shared_ids = shared_ids[shared_ids < members["bucket"][0].as_py()]
    indicators = []
    for filter_ids, counts in sides:
        filter_ids = filter_ids.to_numpy()
        is_shared = np.isin(filter_ids, shared_ids)
        indicators.append(np.zeros((len(counts), len(shared_ids)), np.float32))
        indicators[-1][
            ragged.lengths_to_row_ids(counts)[is_shared],
            np.searchsorted(shared_ids, filter_ids[is_shared]),
        ] = 1
    return indicators[0] @ indicators[1].T > 0
