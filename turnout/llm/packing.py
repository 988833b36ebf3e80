"""Pack tokenized documents into fixed-length training sequences."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import bin_slack, ragged, tokens
from turnout.llm.batches import Batches, Columns, groups, map_batches
from turnout.session import get_shuffle_partitions

POOL_BYTES = 4 << 20
ROW_BYTES = 64

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# (document's row index in its pool, token offset within the document, length in tokens)
Piece = tuple[int, int, int]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    separator: int = 0,
    max_slack: int = 16,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``separator`` to each, and pack them into ``capacity``-token sequences.

    Each document is split into as many full sequences as possible. The remainders are packed by
    minimum bin slack within pools, which are hash partitions of the corpus holding about
    ``pool_bytes`` of text. Sequences with more than ``max_slack`` unused positions are then filled
    by splitting the emptiest of them; ``max_slack=capacity`` never splits a document that fits in
    one sequence. Texts are shuffled once; token ids are never shuffled.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence. Sequence ids may have gaps and are independent of the input's partitioning and order.

    A null or empty text yields only the separator. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    tokenizer_definition = tokens.read_tokenizer(tokenizer_file)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    n_pools = math.ceil(n_bytes / pool_bytes)
    pooled = texts.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools))
    )

    def pack_partition(batches: Batches):
        for pool in groups(batches, "pool"):
            ids, counts = tokens.encoder(tokenizer_definition).encode(pool["text"])
            ids = np.insert(ids, np.cumsum(counts), separator)
            counts = counts + 1
            sequences = _merge_underfilled_sequences(
                _pack_sequences(counts, capacity), capacity, max_slack
            )
            yield _build_piece_rows(pool, n_pools, sequences, ids, counts)

    by_pool = pooled.repartitionById(
        min(n_pools, get_shuffle_partitions(texts.sparkSession)),
        F.col("pool").cast("int"),
    )
    return map_batches(
        by_pool.sortWithinPartitions("pool", "doc_id", "text"),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the pieces' start ``offsets`` and the token ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, 4 * padded_length, F.lit(padding.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _pack_sequences(counts: np.ndarray, capacity: int) -> list[list[Piece]]:
    pieces = [
        (row, start, min(capacity, count - start))
        for row, count in enumerate(counts.tolist())
        for start in range(0, count, capacity)
    ]
    bins = bin_slack.pack([length for _, _, length in pieces], capacity)
    return [[pieces[index] for index in piece_indices] for piece_indices in bins]


def _merge_underfilled_sequences(
    sequences: list[list[Piece]], capacity: int, max_slack: int
) -> list[list[Piece]]:
    """Split the emptiest underfilled sequences across the others, eliminating as many as fully fit."""

    def get_slack(sequence: list[Piece]) -> int:
        return capacity - sum(length for _, _, length in sequence)

    underfilled = sorted(
        (sequence for sequence in sequences if get_slack(sequence) > max_slack),
        key=get_slack,
    )
    pending_pieces = []
    for _ in range(sum(map(get_slack, underfilled)) // capacity):
        pending_pieces += underfilled[-1]
        underfilled.pop().clear()
    for sequence in reversed(underfilled):
        while pending_pieces and (slack := get_slack(sequence)):
            row, start, length = pending_pieces.pop()
            sequence.append((row, start, min(length, slack)))
            if length > slack:
                pending_pieces.append((row, start + slack, length - slack))
    return [sequence for sequence in sequences if sequence]


def _build_piece_rows(
    pool: pa.RecordBatch,
    n_pools: int,
    sequences: list[list[Piece]],
    ids: np.ndarray,
    counts: np.ndarray,
) -> Columns:
    piece_counts = np.array([len(sequence) for sequence in sequences])
    row, start, length = np.array(
        [piece for sequence in sequences for piece in sequence]
    ).T
    sequence_index = ragged.lengths_to_row_ids(piece_counts)
    token_offsets = ragged.lengths_to_offsets(length)
    offset = (
        token_offsets[:-1]
        - token_offsets[ragged.lengths_to_offsets(piece_counts)[sequence_index]]
    )
    text_order = np.lexsort((start, row))
    row, start, length, sequence_index, offset = np.array(
        [row, start, length, sequence_index, offset]
    )[:, text_order]
    return {
        "doc_id": pool["doc_id"].take(row),
        "start": start,
        "length": length,
        "ids": ragged.to_binary(
            ids.astype("<u4", copy=False), 4 * ragged.lengths_to_offsets(length)
        ),
        "doc_tokens": counts[row],
        "sequence_id": sequence_index * n_pools + pool["pool"][0].as_py(),
        "offset": offset,
    }
