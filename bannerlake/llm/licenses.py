"""Detect licences by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match the identifier sequence, so the number and order of clauses determine
which licence, if any, is detected. Runs in a single pass of built-in Spark functions, with no shuffle.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    GRANT_PATTERN,
    KEYWORDS,
    LICENSE_NAMES,
    RULES,
    STANDARD_SENTENCES,
)

# A sentence ends at terminal punctuation followed by whitespace (except in "v. 2.0") or at a line with no words.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?!\S)|\n[^\p{L}\p{N}\n]*+\n"
# A licence tag line is treated as a separate sentence, even without terminal punctuation.
_TAG_LINE = r"(?dm)^[^\p{L}\n]*+((?:spdx-license-identifier|license):.*)"


def _split_sentences(lowercase_text: Column) -> Column:
    text = F.regexp_replace(
        F.replace(lowercase_text, F.lit("licenc"), F.lit("licens")),
        _TAG_LINE,
        "\n\n$1\n\n",
    )
    return F.transform(
        F.split(text, _SENTENCE_END),
        lambda raw: F.trim(F.regexp_replace(raw, r"[^\p{L}0-9+]+", " ")),
    )


def _tag_known_phrases(sentence: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Replace each known phrase with its identifier in angle brackets."""
    for identifier, pattern in patterns:
        sentence = F.regexp_replace(
            sentence, rf"(?<![^ >]){pattern}(?![^ +])", f"<{identifier}>"
        )
    return sentence


def _extract_identifiers(sentence: Column) -> Column:
    """Return the bracketed identifiers for a normalised sentence, or an empty string if none match."""
    standard_tagged = _tag_known_phrases(sentence, STANDARD_SENTENCES)
    name_tagged = F.regexp_replace(
        _tag_known_phrases(standard_tagged, LICENSE_NAMES),
        "^(?=[^<]*+$).*licens",
        "<unknown-grant>",
    )
    tagged = F.when(
        sentence.rlike(GRANT_PATTERN) & ~sentence.rlike(NEGATION_PATTERN), name_tagged
    ).otherwise(standard_tagged)
    return F.array_join(F.regexp_extract_all(tagged, F.lit("<[^>]+>"), 0), "")


def _match_licenses(sequence: Column) -> Column:
    """Apply the rules in order. An "all rights reserved" copyright line just before a grant counts as part of it."""
    for name, pattern in RULES:
        sequence = F.regexp_replace(
            sequence, f"(?:<copyright><all-rights-reserved>)?(?:{pattern})", f"[{name}]"
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1))


def _contains_any(text: Column, keywords: Iterable[str]) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences declared anywhere in the text of each row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, the matched `sentence_ids` and the distinct `licenses`, both in text order, and the
    `category` of the most restrictive licence. Licences that are only mentioned, or are negated, are
    ignored; a grant of an unrecognised licence is reported as `Unknown`.

    Texts without a notice, including null and empty ones, get empty arrays and the category `none`. Rows are
    processed independently, so null ids and duplicate rows are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    lowercased = docs.select("doc_id", F.lower("text").alias("lowered"))
    candidates = F.filter(
        _split_sentences(F.col("lowered")),
        lambda sentence: _contains_any(sentence, KEYWORDS),
    )
    sequence = F.when(
        _contains_any(F.col("lowered"), KEYWORDS),
        F.array_join(F.transform(candidates, _extract_identifiers), ""),
    )
    matches = lowercased.select(
        "doc_id", F.coalesce(sequence, F.lit("")).alias("sequence")
    ).select(
        "doc_id",
        F.regexp_extract_all("sequence", F.lit("<([^>]+)>"), 1).alias("sentence_ids"),
        _match_licenses(F.col("sequence")).alias("licenses"),
    )
    names = F.array_join("licenses", " ")
    category_cases = (
        F.when(names.rlike(f"(?:^| )(?:{prefixes})"), category)
        for category, prefixes in CATEGORIES
    )
    return matches.withColumn("category", F.coalesce(*category_cases, F.lit("none")))
