"""A Bloom filter stored as a table, so that it can be built and probed in parallel at any size."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.files import HadoopFileSystem
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import new_folder

# Four IDs per 64-bit word, at six bits each, give a false positive rate of about 0.5%.
IDS_PER_WORD = 4
BITS_PER_ID = 6


def _word_index(column: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(word_count)).alias("word_no")


def _bit_mask(column: str) -> Column:
    """Return an ID's bit mask within its word. Each bit position comes from a separate 6-bit slice of a second hash."""
    id_hash = F.xxhash64(F.lit("bits"), column)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_ID)
    )
    return reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )


@dataclass(frozen=True)
class BloomTable:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007): each ID maps to a single word, stored as one row."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str, path: str) -> "BloomTable":
        """Build a filter from the IDs in `column` and write it to `path`."""
        word_count = (
            math.ceil(df.agg(F.approx_count_distinct(column)).first()[0] / IDS_PER_WORD)
            + 1
        )
        words_df = df.groupBy(_word_index(column, word_count)).agg(
            F.bit_or(_bit_mask(column)).alias("bits")
        )
        # Sorted word indexes compress to a few bits each with Parquet v2 delta encoding.
        words_df.sortWithinPartitions("word_no").write.option(
            "parquet.writer.version", "v2"
        ).parquet(path)
        HadoopFileSystem(df.sparkSession).write_note(
            f"{path}/_word_count.json", word_count
        )
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        """Load the filter stored at `path`."""
        words_df = spark.read.schema("word_no long, bits long").parquet(path)
        return cls(
            words_df, HadoopFileSystem(spark).read_note(f"{path}/_word_count.json")
        )

    def mark(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add `flag_column` to rows with distinct IDs: true for every ID in the filter, plus a few false positives."""
        mask = _bit_mask(column)
        probed_df = df.select("*", _word_index(column, self.word_count)).join(
            self.words, "word_no", "left"
        )
        return probed_df.select(
            *df.columns,
            F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_column),
        )


def approx_installer_suppression(
    spark: SparkSession, source: Source, filter_path: str | None = None
) -> DataFrame:
    """Write a Bloom filter of users who installed the app, and flag the viewers to exclude from further install ads."""
    loaded = Loaded(spark, source)
    installer_filter = BloomTable.build(
        loaded.installs(), "user_id", filter_path or new_folder(spark, "installers")
    )
    viewers_df = (
        loaded.records(IMPRESSIONS)
        .groupBy("user_id")
        .agg(F.count("*").alias("raw_rows"))
    )
    return installer_filter.mark(viewers_df, "user_id", "suppress")
