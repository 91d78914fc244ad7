"""Build training sequences from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return the columns of `documents`. Each stage's output is written to the shared directory
and read back, so executor loss never causes an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.llm.line_templates import drop_template_lines
from bannerlake.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from bannerlake.llm.packing import pack_documents, explode_sequence_pieces
from bannerlake.llm.quality import (
    keep_good_documents,
    extract_document_features,
    train_quality_model,
)
from bannerlake.llm.queries import SOURCE_WEIGHTS, read_table, training_labels
from bannerlake.llm.simhash import drop_near_duplicates
from bannerlake.llm.working import ScratchTables

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the `labels` table in `sf_dir`.

    Null text is scored as empty text, and duplicate rows get the same result.
    All rows are kept if the labels do not include both classes.
    """
    model = train_quality_model(
        extract_document_features(docs), training_labels(spark, sf_dir)
    )
    return keep_good_documents(docs.select(*COLUMNS), model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, except in the first document that contains it.

    No rows are dropped: null text stays null, and text with all lines removed becomes empty. `n_chars` is recomputed.
    """
    return _recompute_n_chars(
        drop_template_lines(docs.select(*COLUMNS), keep_first=True)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (three-word shingles, Hamming distance of at most 2).

    Null and empty texts form one cluster. Duplicate rows are kept at most once, and rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 5, 2, 1 assigned cyclically. Upsampled documents get one row per copy.

    Null is treated as a separate source. Texts without words are never sampled. `n_chars` is recomputed.
    """
    return _recompute_n_chars(
        apply_mix_plan(
            plan_mix(docs.select(*COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most 1,024 tokens.

    Returns one row per document chunk, with its position and token IDs.
    Duplicate rows are each packed, and null or empty text produces only the end token.
    """
    return explode_sequence_pieces(pack_documents(docs, window=1024))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Extra columns are dropped, and empty input gives empty output."""
    scratch_tables = ScratchTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    stale_tables = []
    for name, stage in STAGES:
        docs = scratch_tables.store(name, stage(spark, docs, sf_dir))
        scratch_tables.discard(*stale_tables)
        stale_tables = [name]
    return docs
