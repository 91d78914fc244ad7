"""Queries that run each corpus operator with production settings on a full table from a Parquet directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding, label) and `pages` (page_id, url, html). The queries report sizes and digests instead
of the texts, tokens and files returned by the underlying operators.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.llm.embedding_dedup import find_embedding_duplicates
from bannerlake.llm.licenses import scan_licenses
from bannerlake.llm.line_templates import drop_template_lines
from bannerlake.llm.mixing import assign_cyclic_weights, plan_mix
from bannerlake.llm.packing import pack_documents, explode_sequence_pieces
from bannerlake.llm.quality import (
    PASS_SCORE,
    extract_document_features,
    train_quality_model,
)
from bannerlake.llm.simhash import group_by_simhash
from bannerlake.llm.substring_dedup import remove_repeated_passages
from bannerlake.llm.top_k import quantize, top_k_search
from bannerlake.llm.warc_pages import extract_archived_pages, write_warc
from bannerlake.llm.warc_reader import read_warc
from bannerlake.workspace import new_folder

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for classifier evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by fixed-point inner product for each vector whose id is a multiple of 100."""
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 1024)
    )
    return top_k_search(vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_repeats=3,
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position and token id checksum in packed sequences of at most 1,024 tokens."""
    pieces_df = explode_sequence_pieces(
        pack_documents(read_table(spark, data_dir, "documents"), window=1024, end_id=0)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report each document's bytes removed and output digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and prediction from a model trained without the holdout labels."""
    features_df = extract_document_features(read_table(spark, data_dir, "documents"))
    model = train_quality_model(features_df, training_labels(spark, data_dir))
    scored_df = features_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("features")).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (same label, cosine similarity of at least 0.93) and its duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a maximum Hamming distance of 2."""
    groups_df = group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template appears in at least three documents, and return the cleaned text and line counts."""
    docs_df = read_table(spark, data_dir, "documents")
    line_count = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast("long")
    cleaned_df = drop_template_lines(
        docs_df.select("doc_id", "text", line_count.alias("n_lines")), min_documents=3
    )
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        "text",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, restrictiveness category and matching sentence ids."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "licenses", "category", "sentence_ids")


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, read them back and return per-page metadata."""
    warc_dir = new_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    pages_df = extract_archived_pages(read_warc(spark, warc_dir))
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
