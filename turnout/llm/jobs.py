"""Jobs that apply each corpus operator to a full table, using our training settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.chat import format_conversations
from turnout.llm.corpus import read_corpus_table
from turnout.llm.embedding_dedup import cluster_embeddings
from turnout.llm.jaccard_join import cluster_by_jaccard
from turnout.llm.line_dedup import dedup_lines
from turnout.llm.mixing import ANY, MixConfig, mix_sources
from turnout.llm.packing import pack_documents
from turnout.llm.quality import fit_quality_model, score_quality
from turnout.llm.substring_dedup import dedup_substrings
from turnout.llm.tokens import count_tokens
from turnout.llm.vector_search import find_nearest_neighbours
from turnout.llm.warc_reader import list_records, read_chunks
from turnout.llm.warc_writer import write_archives
from turnout.workspace import resolve_output_folder

QUALITY_THRESHOLD = 0.7
QUERY_ID_INTERVAL = 50

# Curated sources by domain. All other sources default to the web domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "science": ("src5", "src6"),
    "news": ("src7", "src8", "src9", "src10", "src11"),
}
TRAINING_MIX = MixConfig(
    weights={
        ("web",): 40,
        ("books",): 25,
        ("news",): 20,
        ("science",): 15,
        (ANY, "en"): 50,
        (ANY, "de"): 18,
        (ANY, "fr"): 18,
        (ANY, "es"): 14,
        ("web", ANY, "src0"): 4,
    },
    max_epochs=2,
)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents with repeated three-line spans removed, keeping the first occurrence."""
    return dedup_lines(read_corpus_table(spark, sf_dir, "documents")).drop("removed")


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 20-word spans, and return each document's word counts and a digest of the remaining text."""
    deduped_df = dedup_substrings(
        read_corpus_table(spark, sf_dir, "documents"), keep_layout=False
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, sf_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings using a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the documents from model training."""
    scored_df = with_quality(read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def training_mix(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Sample to the target weights, with a token budget equal to the corpus size and at most two epochs."""
    return mix_sources(
        build_mixing_input(
            read_corpus_table(spark, sf_dir, "documents"), tokenizer_file
        ),
        TRAINING_MIX,
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_file
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as tagged text, with a loss mask that selects the assistant's content."""
    return format_conversations(read_corpus_table(spark, sf_dir, "conversations"))


def archived_pages(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    folder = resolve_output_folder(spark, output, "archives")
    write_archives(read_corpus_table(spark, sf_dir, "pages"), folder)
    return list_records(read_chunks(spark, folder))


def with_quality(documents: DataFrame, sf_dir: str) -> DataFrame:
    """Score ``documents`` with a model trained on the labelled documents in ``sf_dir``, excluding the holdout set."""
    corpus_df, labels = (
        read_corpus_table(documents.sparkSession, sf_dir, name)
        for name in ("documents", "labels")
    )
    return score_quality(
        documents, fit_quality_model(corpus_df, labels.filter(~_is_held_out()))
    )


def build_mixing_input(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``domain``, ``lang``, ``source`` and ``n_tokens`` for each document."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    ]
    domain = F.coalesce(*domain_cases, F.lit("web")).alias("domain")
    return count_tokens(
        documents.select("doc_id", domain, "lang", "source", "text"), tokenizer_file
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
