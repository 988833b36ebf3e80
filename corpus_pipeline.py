"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns, including any extra ones, and empty input
produces empty output. See the operators' docstrings for how edge cases are handled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import corpus, jobs
from turnout.llm.jaccard_join import cluster_by_jaccard
from turnout.llm.line_dedup import dedup_lines
from turnout.llm.mixing import mix_sources
from turnout.llm.packing import pack_documents
from turnout.sources.tables import write_table
from turnout.workspace import resolve_output_folder

# Mixing runs right after deduplication, so it only downsamples sources and never repeats documents.
SINGLE_EPOCH_MIX = replace(jobs.TRAINING_MIX, share=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    scored_df = jobs.with_quality(_wrap_documents(docs), sf_dir)
    return corpus.unwrap(
        scored_df.filter(F.col("score") >= jobs.QUALITY_THRESHOLD), text=F.col("text")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows and drop documents that become blank as a result.

    ``n_chars`` is updated to match the new text. Unmodified documents are kept as is, even if blank.
    """
    deduped_df = dedup_lines(_wrap_documents(docs))
    is_unchanged = F.col("n_removed") == 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return corpus.unwrap(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **updated_columns
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with a null id are dropped."""
    representatives_df = cluster_by_jaccard(docs).filter("doc_id = component_id")
    return corpus.unwrap(
        _filter_by_doc_ids(docs, representatives_df).dropDuplicates(
            corpus.DOCUMENT_KEY_COLUMNS
        )
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the tokens, matching the target weights as closely as the sources allow.

    The document that exhausts a source's budget is kept in full. Rows without an id or text are dropped.
    """
    return corpus.unwrap(
        _filter_by_doc_ids(
            docs, mix_sources(jobs.build_mixing_input(docs), SINGLE_EPOCH_MIX)
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids, packed into 1,024-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents, writing each result to ``<output>/<name>`` and reading it back."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in ``row`` so operators cannot overwrite them."""
    return corpus.wrap(docs).select(
        "doc_id", "row.text", F.col("row").withField("text", F.lit("")).alias("row")
    )


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    return corpus.wrap(docs).join(selected_df.select("doc_id"), "doc_id", "left_semi")
