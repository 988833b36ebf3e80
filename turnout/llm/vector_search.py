"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH."""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm import ragged, vectors
from turnout.llm.batches import Batches, Columns, map_batches, slice_by_rows
from turnout.llm.cross_polytope import CrossPolytopeTables
from turnout.llm.tiles import Tile, map_tiles, build_probe_tiles
from turnout.operators.lookup import digest
from turnout.workspace import materialize, materialize_and_release

TILE_ROWS = 1024
MAX_BUFFERED_MATCHES = 200_000
PAIRS_PER_BATCH = 8192
MATCH_SCHEMA = "query_id long, vec_id long, score double"
# Matrix products may round the similarities of identical vectors differently, but by far less than this.
ROUNDING_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    n_tables: int = 6,
    bucket_rows: int = 512,
    tuning_queries: int = 128,
    seed: int = 42,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query. Both inputs need ``vec_id`` and ``embedding``.

    Each row is indexed in ``n_tables`` hash tables, with the bucket count scaled to give about
    ``bucket_rows`` rows per bucket. Each query probes its most likely buckets, and the candidates are
    reranked by exact cosine similarity. The probe count is the smallest that reaches the target
    ``recall`` against exact search on a seeded sample of ``tuning_queries`` queries.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (double-precision cosine similarity).
    Ties go to the smaller ``vec_id``, and a query never matches its own id. Rows with a null id are
    dropped, as are vectors that are null, zero, or contain a null or non-finite component. Shorter
    vectors are zero-padded. Repeated ids are deduplicated, keeping the best score. Other columns
    are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1.")
    corpus = materialize_and_release(
        _limit_duplicate_vectors(
            vectors.validate_embeddings(embeddings).dropna(), k + 1
        )
    )
    valid_queries = materialize(vectors.validate_embeddings(queries).dropna())
    (n_rows, dimension), (_, query_dimension) = vectors.get_shape(
        corpus
    ), vectors.get_shape(valid_queries)
    tables = CrossPolytopeTables.draw(
        max(dimension, query_dimension), n_rows / bucket_rows, n_tables, seed
    )
    sample = (
        valid_queries.orderBy(F.xxhash64(F.lit(seed), "id", "vector"))
        .limit(tuning_queries)
        .toArrow()
    )
    n_probes = _tune_probe_count(tables, corpus, sample, k, recall)

    all_vectors = corpus.withColumn("is_probe", F.lit(False)).union(
        valid_queries.withColumn("is_probe", F.lit(True))
    )
    assignments = _assign_buckets(corpus, tables, 1, False).union(
        _assign_buckets(valid_queries, tables, n_probes, True)
    )
    tiled = build_probe_tiles(assignments, TILE_ROWS).join(
        all_vectors, ["id", "is_probe"]
    )
    return _rank_matches(
        map_tiles(
            tiled,
            lambda tiles: _find_best_matches(tiles, tables.width, k),
            MATCH_SCHEMA,
        ),
        k,
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector; the rest would always lose the tie-break."""
    window = Window.partitionBy(*digest("vector").values()).orderBy("id")
    return (
        df.withColumn("copy", F.dense_rank().over(window))
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _assign_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int, is_probe: bool
) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_rows(batches, TILE_ROWS):
            buckets = tables.buckets(
                vectors.to_unit_vectors(batch["vector"], tables.width), n_probes
            )
            yield {
                "id": np.repeat(batch["id"], buckets[0].size),
                "bucket": buckets.ravel(),
            }

    return map_batches(df, hash_batches, "id long, bucket long").withColumn(
        "is_probe", F.lit(is_probe)
    )


def _tune_probe_count(
    tables: CrossPolytopeTables,
    corpus: DataFrame,
    sample: pa.Table,
    k: int,
    recall: float,
) -> int:
    """Return the fewest probes that reach ``recall`` on the sample, using one exact scan as ground truth."""
    if not len(sample):
        return 1
    [query_batch] = sample.combine_chunks().to_batches()

    def search_exact(batches: Batches) -> Iterator[Columns]:
        return _find_best_matches(
            ((batch, query_batch) for batch in slice_by_rows(batches, TILE_ROWS)),
            tables.width,
            k,
        )

    ground_truth = _rank_matches(
        map_batches(corpus, search_exact, MATCH_SCHEMA), k
    ).selectExpr("query_id", "vec_id AS id")
    pairs = corpus.join(F.broadcast(ground_truth), "id").toArrow()
    if not len(pairs):
        return 1
    query_idx = pc.index_in(pairs["query_id"], query_batch["id"]).to_numpy()
    neighbour_buckets = tables.buckets(
        vectors.to_unit_vectors(pairs["vector"].combine_chunks(), tables.width)
    )
    unit_queries = vectors.to_unit_vectors(query_batch["vector"], tables.width)
    max_probes = 1
    while True:
        hits = (
            tables.buckets(unit_queries, max_probes)[query_idx] == neighbour_buckets
        ).any(axis=1)
        recall_curve = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall_curve[-1] >= recall:
            n_probes = int(np.argmax(recall_curve >= recall)) + 1
            _log.info(
                "%d of %d buckets per table find %.3f",
                n_probes,
                tables.n_buckets,
                recall_curve[n_probes - 1],
            )
            return n_probes
        max_probes *= 2


def _find_best_matches(tiles: Iterable[Tile], width: int, k: int) -> Iterator[Columns]:
    """Yield partial top-k matches per query, buffering across tiles to reduce shuffle size."""
    buffer, n_buffered = [], 0
    for members, probes in tiles:
        buffer.append(_rerank(members, probes, width, k))
        n_buffered += len(buffer[-1][0])
        if n_buffered >= MAX_BUFFERED_MATCHES:
            yield _select_top_k(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield _select_top_k(buffer, k)


def _rerank(
    members: pa.RecordBatch, probes: pa.RecordBatch, width: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return query ids, member ids and cosine similarities for pairs that may be in a query's top ``k``."""
    member_ids = members["id"].to_numpy()
    query_ids = probes["id"].to_numpy()
    candidates, queries = (
        vectors.to_scaled_matrix(batch["vector"], width) for batch in (members, probes)
    )
    approx_scores = vectors.cosine_similarities(queries, candidates)
    approx_scores[query_ids[:, None] == member_ids] = -np.inf
    n_duplicates = len(member_ids) - len(np.unique(member_ids))
    cutoff_idx = max(len(member_ids) - k - n_duplicates, 0)
    thresholds = np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
    query_idx, member_idx = np.nonzero(approx_scores > thresholds - ROUNDING_TOLERANCE)
    dot_products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), PAIRS_PER_BATCH):
        chunk = slice(start, start + PAIRS_PER_BATCH)
        dot_products[chunk] = (
            queries[query_idx[chunk]] * candidates[member_idx[chunk]]
        ).sum(axis=1)
    scores = dot_products / (
        vectors.row_norms(queries)[query_idx]
        * vectors.row_norms(candidates)[member_idx]
    )
    return query_ids[query_idx], member_ids[member_idx], scores


def _select_top_k(matches: list[tuple[np.ndarray, ...]], k: int) -> Columns:
    query_ids, member_ids, scores = map(np.concatenate, zip(*matches, strict=True))
    order = np.lexsort((-scores, member_ids, query_ids))
    order = order[ragged.changes(query_ids[order], member_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    _, counts = np.unique(query_ids[order], return_counts=True)
    top_k_idx = order[ragged.concat_ranges(0, counts) < k]
    return {
        "query_id": query_ids[top_k_idx],
        "vec_id": member_ids[top_k_idx],
        "score": scores[top_k_idx],
    }


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    pairs = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
