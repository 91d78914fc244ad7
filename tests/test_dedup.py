"""Tests that deduplication keeps one complete row per key, regardless of input order or batching."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from bannerlake.operators.dedup import keep_best, net_changes, compute_dedup_changes
from bannerlake.operators.joins import sifted
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, get_query_plan

SCHEMA = "key string, flag int, text string"
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "A", "a ", *"bcdefghijk"]),
        st.sampled_from([None, -(2**31), -1, 0, 1, 2**31 - 1]),
        st.sampled_from([None, "", "z", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "😀"]),
    ),
    min_size=20,
)


def get_top_ranked_rows_by_key(rows: list[tuple]) -> dict:
    lowest_priority_first = sorted(
        rows,
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2]),
        reverse=True,
    )
    return {row[0]: row for row in lowest_priority_first}


@given(ROWS_STRATEGY)
def test_keeps_highest_flag_and_breaks_ties_by_smallest_text(spark, rows):
    shuffled_df = create_local_df(spark, rows * 2, SCHEMA).repartition(5)
    assert_same_rows(
        keep_best(shuffled_df, ["key"], "flag"),
        get_top_ranked_rows_by_key(rows).values(),
    )


@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_dedup_changes_match_diff_of_old_and_new_results(
    spark, existing_rows, incoming_rows
):
    expected_changes = Counter(
        get_top_ranked_rows_by_key(existing_rows + incoming_rows).values()
    )
    expected_changes.subtract(get_top_ranked_rows_by_key(existing_rows).values())
    changes_df = compute_dedup_changes(
        create_local_df(spark, existing_rows, SCHEMA),
        create_local_df(spark, incoming_rows, SCHEMA),
        ["key"],
        "flag",
    )
    assert_same_rows(
        changes_df, [(*row, sign) for row, sign in expected_changes.items() if sign]
    )


@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_splits_existing_rows_by_match_on_incoming_keys(
    spark, existing_rows, incoming_rows
):
    incoming_by_key = get_top_ranked_rows_by_key(incoming_rows)
    matched_df, unmatched_df = sifted(
        create_local_df(spark, existing_rows, SCHEMA),
        create_local_df(spark, incoming_rows, SCHEMA),
        ["key"],
    )
    assert_same_rows(
        matched_df, [row for row in existing_rows if row[0] in incoming_by_key]
    )
    assert_same_rows(
        unmatched_df, [row for row in existing_rows if row[0] not in incoming_by_key]
    )


def test_opposite_changes_cancel(spark):
    changes_df = create_local_df(
        spark, [("a", 1), ("a", -1), (None, 1), ("b", -1)], "key string, sign int"
    )
    assert_same_rows(net_changes(changes_df), [(None, 1), ("b", -1)])


def test_dedup_uses_partial_aggregation_before_shuffle(spark):
    assert "partial_min" in get_query_plan(
        keep_best(create_local_df(spark, [("a", 1, "z")], SCHEMA), ["key"], "flag")
    )
