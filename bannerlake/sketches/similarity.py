"""Audience similarity using MinHash LSH over coordinated samples (Broder, 1997; Gibbons and Tirthapura, 2001)."""

import math

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.operators.joins import LookupTable
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import checkpoint, checkpoint_with_metrics

# A signature holds one to two times this many members; smaller sets are kept in full.
# This gives a standard error of at most 0.011 for a similarity near 0.15.
SIGNATURE_SIZE = 1000
# Probability that two sets at the threshold collide in a band of two MinHashes. At 1.25x the threshold it is 0.996.
CANDIDATE_PROBABILITY = 0.97
# A member is a hub, such as a catch-all user, if it appears in more than both this number and this share of signatures.
HUB_SETS = 50
HUB_SHARE = 0.25


def _max_sampling_level() -> Column:
    return F.floor(63 - F.log2(F.shiftrightunsigned("member", 1) + 1.0))


def _signatures(members_df: DataFrame) -> DataFrame:
    """Downsample each set's hashed members to signature size, at a sampling rate of 2^-`level`.

    A member's hash determines its maximum level, consistently across sets. Only sampled members are shuffled.
    Hubs are flagged with `is_hub`.
    """
    sampling_level = F.greatest(
        F.floor(F.log2(F.approx_count_distinct("member") / SIGNATURE_SIZE)), F.lit(0)
    )
    levels_df, metrics = checkpoint_with_metrics(
        members_df.groupBy("set_id").agg(sampling_level.alias("level")),
        sets=F.count("*"),
    )
    hashed_df = (
        LookupTable(levels_df, "set_id")
        .attach(members_df)
        .withColumn("member", F.xxhash64("member"))
    )
    sampled_df = checkpoint(
        hashed_df.filter(_max_sampling_level() >= F.col("level")).distinct()
    )
    hubs_df = (
        sampled_df.groupBy("member")
        .count()
        .filter(F.col("count") > max(HUB_SETS, HUB_SHARE * metrics["sets"]))
    )
    joined_df = LookupTable(hubs_df, "member").attach(sampled_df, "left")
    return joined_df.withColumn("is_hub", F.col("count").isNotNull())


def _band_keys(members: Column, num_bands: int) -> Column:
    """Return one LSH key per band, combining the MinHash values of the hashed `members` under two permutations."""
    multipliers = (
        numpy.random.default_rng(0).integers(-(2**63), 2**63, (2 * num_bands, 1)) | 1
    )

    def compute_keys(sets: pyarrow.Array) -> pyarrow.Array:
        minhashes = (
            (multipliers * hashes.values.to_numpy()).min(axis=1) for hashes in sets
        )
        return pyarrow.array(
            [minhash[:num_bands] * 3 + minhash[num_bands:] for minhash in minhashes],
            pyarrow.list_(pyarrow.int64()),
        )

    return F.arrow_udf(compute_keys, "array<long>")(members)


def samples_by_level(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return each set's sampled `members` at its `own` level and at the levels of larger sets it could be similar to.

    The `plain` column holds the non-hub members.
    """
    member = F.col("member")
    max_level = F.least(
        _max_sampling_level(), F.col("level") + math.ceil(-math.log2(threshold))
    )
    return checkpoint(
        _signatures(members_df)
        .select(
            "set_id",
            "member",
            "is_hub",
            F.posexplode(F.sequence("level", max_level)).alias("deeper", "level"),
        )
        .groupBy("set_id", "level", (F.col("deeper") == 0).alias("own"))
        .agg(
            F.collect_list(member).alias("members"),
            F.collect_list(F.when(~F.col("is_hub"), member)).alias("plain"),
        )
    )


def candidate_pairs(samples_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a band key at the higher `level` of the two and are close enough in size to be similar.

    A hub would put a large share of all small sets into one LSH bucket, so hubs are included only for sets
    so dominated by them that hubs alone could make the set similar to another.
    """
    num_bands = math.ceil(
        math.log1p(-CANDIDATE_PROBABILITY)
        / math.log1p(-min(threshold**2, CANDIDATE_PROBABILITY))
    )
    is_hub_dominated = F.size("plain") <= (1 - threshold / 2) * F.size("members")
    variants = F.array(
        F.when(F.size("plain") > 0, F.col("plain")),
        F.when(is_hub_dominated, F.col("members")),
    )
    variants_df = samples_df.withColumn("version", F.explode(F.array_compact(variants)))
    band_keys = F.posexplode(_band_keys(F.col("version"), num_bands)).alias(
        "band", "key"
    )
    banded_df = checkpoint(
        variants_df.select(
            "set_id", "level", "own", F.size("members").alias("size"), band_keys
        )
    )
    left_id = F.col("a.set_id")
    right_id = F.col("b.set_id")
    return (
        banded_df.filter("own")
        .alias("a")
        .join(banded_df.alias("b"), ["key", "band", "level"])
        .filter((left_id < right_id) | ~F.col("b.own"))
        .filter(
            F.least("a.size", "b.size") >= threshold * F.greatest("a.size", "b.size")
        )
        .select(
            F.least(left_id, right_id).alias("set_a"),
            F.greatest(left_id, right_id).alias("set_b"),
            "level",
        )
        .distinct()
    )


def similar_sets(members_df: DataFrame, threshold: float) -> DataFrame:
    """Find set pairs with an estimated Jaccard `similarity` of at least `threshold`, given (`set_id`, `member`) rows.

    Both samples are complete at the higher of the two sets' levels, so their similarity at that level estimates
    that of the full sets. It is computed only for `candidate_pairs`.
    """
    samples_df = samples_by_level(members_df, threshold)
    pairs_df = candidate_pairs(samples_df, threshold)
    for side in "ab":
        side_df = samples_df.select(
            F.col("set_id").alias(f"set_{side}"), "level", F.col("members").alias(side)
        )
        pairs_df = pairs_df.join(side_df, [f"set_{side}", "level"])
    intersection_size = F.size(F.array_intersect("a", "b"))
    similarity = (
        intersection_size / (F.size("a") + F.size("b") - intersection_size)
    ).alias("similarity")
    return pairs_df.select("set_a", "set_b", similarity).filter(
        F.col("similarity") >= threshold
    )


def approx_similar_banner_audiences(
    spark: SparkSession, source: Source, threshold: float = 0.16
) -> DataFrame:
    """Find pairs of banners with substantially overlapping audiences.

    The default threshold lies between the pairs that should be reported (0.2 and above) and those
    that must not be (below 0.1), several standard errors from each.
    """
    impressions_df = (
        Loaded(spark, source)
        .records(IMPRESSIONS)
        .filter(F.col("banner_id").isNotNull())
    )
    members_df = impressions_df.select("banner_id", "user_id").toDF("set_id", "member")
    return similar_sets(members_df, threshold).toDF(
        "banner_a", "banner_b", "similarity"
    )
