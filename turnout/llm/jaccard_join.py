"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm import corpus, ragged
from turnout.llm.batches import Columns, map_texts
from turnout.llm.divide_skip import InvertedIndex
from turnout.llm.duplicates import (
    LINKS_SCHEMA,
    LinkAccumulator,
    deduplicate_by_digest,
    with_components,
)
from turnout.llm.skew import salted_join
from turnout.llm.tiles import Tile, map_tiles, build_probe_tiles
from turnout.llm.words import Words, hash_ngrams
from turnout.workspace import materialize_and_release

TILE_SHINGLES = 1 << 19
# Fixed overhead added to each set's size, so the shingle budget also limits the number of sets per tile.
SHINGLES_PER_SET = 512
SHINGLES_PER_WITNESS = 16


def cluster_by_jaccard(
    documents: DataFrame,
    n_words: int = 5,
    threshold_percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of at least ``threshold_percent``.

    A shingle is ``n_words`` consecutive words, ASCII-lowercased and stored as a 64-bit hash.
    A shorter text forms a single shingle. The join has no false negatives and runs in four steps:

    1. Prune documents with too many exclusive shingles to have a match, and deduplicate identical sets.
    2. Index each remaining set in a single *home* bucket, which near duplicates tend to share.
    3. For each set, probe the home buckets of all sets that share one of its rarest shingles.
    4. Within each bucket, use DivideSkip to find the sets with the overlap that the threshold requires.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows it links to directly).

    Rows with null or blank text or no ``doc_id`` are never linked. Repeated rows count as exact
    duplicates. Different texts with the same id share that id's links. Other columns are ignored.
    """
    matcher = _JaccardMatcher(n_words, threshold_percent)
    texts = corpus.select_texts(documents)
    counted_df = texts.join(
        _count_exclusive_shingles(texts, matcher), corpus.DOCUMENT_KEY_COLUMNS, "left"
    )
    sets_df = map_texts(
        counted_df,
        matcher.candidates,
        "id long, n_shingles long, digest binary, shingles array<long>",
    )
    sets_df = materialize_and_release(sets_df)
    representatives = deduplicate_by_digest(sets_df, "shingles")
    bucketed_df = _assign_members_and_probes(
        _select_prefix_shingles(representatives, matcher), matcher
    )
    tiled_df = build_probe_tiles(
        bucketed_df, tile_shingles, F.col("size") + SHINGLES_PER_SET
    )
    links = map_tiles(
        tiled_df.join(representatives.drop("digest"), "id"), matcher.links, LINKS_SCHEMA
    )
    clusters = with_components(sets_df.drop("shingles"), representatives, links)
    return clusters.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


@dataclass(frozen=True)
class _JaccardMatcher:
    """Per-task shingling and matching logic for a given shingle size and similarity threshold."""

    n_words: int
    percent: int

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the threshold is 1 to 100 percent."
            )

    def needed(self, size: np.ndarray | int | Column) -> np.ndarray | int | Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        scaled = size * self.percent + 99
        return F.floor(scaled / 100) if isinstance(size, Column) else scaled // 100

    def head_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length of each set's head: its smallest hashes, slightly more than a match may lack."""
        return np.minimum(sizes - self.needed(sizes) + self.witnesses(sizes), sizes)

    def witnesses(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between the heads of two matching sets, given the smaller set's size."""
        return 1 + self.needed(sizes) // SHINGLES_PER_WITNESS

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles in one flat array, along with the count per text."""
        words = Words.of(pc.ascii_lower(texts))
        n_padding = np.maximum(self.n_words - words.counts, 0)
        padded = np.insert(
            words.hashes(), np.repeat(np.cumsum(words.counts), n_padding), 0
        )
        counts = np.maximum(words.counts - self.n_words + 1, words.counts > 0)
        starts = ragged.lengths_to_offsets(words.counts + n_padding)[:-1]
        shingles = hash_ngrams(padded, self.n_words)[
            ragged.concat_ranges(starts, counts)
        ]
        offsets = ragged.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_distinct = ragged.changes(shingles)
        is_distinct[offsets[:-1][counts > 0]] = True
        return shingles[is_distinct], ragged.row_sums(is_distinct, counts, np.int64)

    def heads(self, batch: pa.RecordBatch) -> Columns:
        """Return the head (the smallest shingle hashes) of each document."""
        shingles, sizes = self.shingle_sets(batch["text"])
        lengths = self.head_size(sizes)
        heads = ragged.to_lists(
            shingles[
                ragged.concat_ranges(ragged.lengths_to_offsets(sizes)[:-1], lengths)
            ],
            lengths,
        )
        return {"doc_id": batch["doc_id"], "variant": batch["variant"], "head": heads}

    def candidates(self, batch: pa.RecordBatch) -> Columns:
        """Return each document's shingle count, plus its shingle set and digest if it could have a match."""
        shingles, sizes = self.shingle_sets(batch["text"])
        n_shared = self.head_size(sizes) - batch["n_own"].fill_null(0).to_numpy()
        is_candidate = (n_shared >= self.witnesses(self.needed(sizes))) & np.asarray(
            batch["doc_id"].is_valid()
        )
        spans = zip(
            pairwise(ragged.lengths_to_offsets(sizes).tolist()),
            is_candidate,
            strict=True,
        )
        return {
            "id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end]) if keep else None
                for (start, end), keep in spans
            ],
            "shingles": ragged.to_lists(
                shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
            ),
        }

    def links(self, tiles: Iterable[Tile]) -> Iterator[Columns]:
        """Index the members of each tile, query the index with each probe, and yield the resulting links."""
        for members, probes in tiles:
            shingles, sizes = ragged.from_lists(members["shingles"])
            index = InvertedIndex(shingles.to_numpy(), sizes)
            accumulator = LinkAccumulator(members)
            probe_ids = probes["id"].to_pylist()
            copy_counts = probes["n_copies"].to_pylist()
            # In a set's home bucket, search only larger ids so that each pair is compared once.
            is_home_bucket = probes["home"].to_numpy() == probes["bucket"].to_numpy()
            starts = (
                np.searchsorted(members["id"], probe_ids, side="right") * is_home_bucket
            ).tolist()
            for probe_id, n_copies, start, query in zip(
                probe_ids, copy_counts, starts, probes["shingles"], strict=True
            ):
                query = query.values.to_numpy()
                member_idx, overlaps = index.search(
                    query, self.needed(len(query)), start
                )
                is_match = 100 * overlaps >= self.percent * (
                    len(query) + sizes[member_idx] - overlaps
                )
                accumulator.add(probe_id, n_copies, member_idx[is_match])
            if accumulator:
                yield accumulator.columns()


def _count_exclusive_shingles(texts: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    """Count the shingles in each document's head that appear in no other head, as ``n_own``."""
    heads = map_texts(
        texts, matcher.heads, "doc_id long, variant int, head array<long>"
    )
    postings = heads.select(
        *corpus.DOCUMENT_KEY_COLUMNS, F.explode("head").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n"),
        *(F.max(name).alias(name) for name in corpus.DOCUMENT_KEY_COLUMNS)
    )
    exclusive_counts = (
        shingle_counts.filter("n = 1")
        .groupBy(*corpus.DOCUMENT_KEY_COLUMNS)
        .agg(F.count("*").alias("n_own"))
    )
    return materialize_and_release(exclusive_counts)


def _select_prefix_shingles(
    representatives: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Return each set's home bucket and prefix: its shared shingles minus the ``min_overlap - 1`` most frequent.

    Matching sets always share a prefix shingle. The home bucket is the smallest hash among the most
    frequent shingles, which exclude those introduced by a near duplicate's edits.
    """
    size = F.array_size("shingles").cast("long").alias("size")
    postings = representatives.select("id", size, "shingles").select(
        "id", "size", F.explode("shingles").alias("shingle")
    )
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    by_frequency = Window.partitionBy("id", "size").orderBy(F.desc("n_rows"), "shingle")
    ranked = salted_join(postings, shared, ["shingle"], ["id"]).withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    rank = F.col("rank")
    min_overlap = matcher.needed(F.col("size"))
    home_bucket = F.min(F.when(rank <= min_overlap, F.col("shingle"))).over(
        Window.partitionBy("id", "size")
    )
    prefixes = ranked.withColumn("home", home_bucket).filter(rank >= min_overlap)
    return materialize_and_release(prefixes.select("id", "size", "home", "shingle"))


def _assign_members_and_probes(
    prefixes: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Make each set a member of its home bucket, and a probe of that or any later bucket that may hold a match."""
    bucket_stats = prefixes.groupBy("shingle", F.col("home").alias("bucket")).agg(
        F.count("*").alias("n_rows"),
        F.max("id").alias("last_id"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    bucket_stats = bucket_stats.withColumn(
        "n_rows", F.sum("n_rows").over(Window.partitionBy("shingle"))
    )
    candidate_buckets = salted_join(
        prefixes, bucket_stats.filter("n_rows > 1"), ["shingle"], ["id"]
    )
    size_filter = (F.col("largest") >= matcher.needed(F.col("size"))) & (
        F.col("size") >= matcher.needed(F.col("smallest"))
    )
    probes = candidate_buckets.filter(size_filter).filter(
        "bucket > home OR (bucket = home AND last_id > id)"
    )
    members = prefixes.selectExpr(
        "id", "size", "home", "home AS bucket", "false AS is_probe"
    )
    return members.union(
        probes.selectExpr("id", "size", "home", "bucket", "true")
    ).distinct()
