"""Small test corpora. All texts, pages and vectors are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.workspace import create_local_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = (
    "ka lo mi ren tu sha vo ne dri é ü ña qui bel zor pa fen gu wix hom".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key node size score rank count features fingerprint bucket digest copies document lines turn "
    "template spans run place party shard payload dropped_lines vector scope data"
).split()


def random_sentence(rng: Random, num_words: int | None = None) -> str:
    num_words = num_words or rng.randint(4, 14)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def random_prose(rng: Random, num_sentences: int) -> str:
    return "".join(
        random_sentence(rng) + rng.choice("   \n") for _ in range(num_sentences)
    ).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_local_df(
            spark, padded_rows, "doc_id long, text string, source string"
        ).repartition(3)
    )
