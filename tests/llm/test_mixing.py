"""Tests that mixing meets its targets via Sainte-Lague apportionment, respects the repeat cap and is reproducible."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from bannerlake.llm.mixing import (
    allocate_capped_budget,
    assign_cyclic_weights,
    apply_mix_plan,
    plan_mix,
    apportion_sainte_lague,
)
from bannerlake.workspace import checkpoint
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_prose


def allocate_seats_sequentially(votes, seats, caps):
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            party
            for party, vote in enumerate(votes)
            if vote and allocated[party] < caps[party]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
    return allocated


def test_apportionment_matches_sequential_highest_quotient_allocation():
    assert apportion_sainte_lague(
        np.array([53_000, 24_000, 23_000]), 7, np.full(3, 7)
    ).tolist() == [3, 2, 2]
    rng = Random(0)
    for _ in range(200):
        votes, caps = (
            [rng.choice([0, 1, 3, 5, rng.randrange(90)]) for _ in range(6)]
            for _ in range(2)
        )
        seats = rng.randrange(120)
        assert apportion_sainte_lague(
            np.array(votes), seats, np.array(caps)
        ).tolist() == allocate_seats_sequentially(votes, seats, caps)


def test_redistributes_excess_budget_until_targets_are_within_caps():
    targets = allocate_capped_budget(
        np.array([5.0, 2.0, 1.0, 0.0]), np.array([30, 36, 300, 300]), 100
    )
    assert targets.tolist() == [30, 36, 34, 0]


RANDOM = Random(0)
SOURCES = ["hot"] * 30 + ["Z", "a", "a", "a", "é", "é", "😀", None, None]
ROWS = [
    (doc_id, random_prose(RANDOM, RANDOM.randint(1, 9)), SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(400)
]
ROWS += [
    (400, None, "a"),
    (401, " \t\n", "empty"),
    (402, random_prose(RANDOM, 900), "hot"),
    (None, "no id", "a"),
    ROWS[0],
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def weights(docs):
    return assign_cyclic_weights(docs, (5, 2, 1))


@pytest.fixture(scope="module")
def plan(docs, weights):
    return checkpoint(plan_mix(docs, weights, shard_documents=40))


def test_assigns_weights_in_code_point_order_with_nulls_last(weights):
    assert list(weights.items()) == [
        ("Z", 5),
        ("a", 2),
        ("empty", 1),
        ("hot", 5),
        ("é", 2),
        ("😀", 1),
        (None, 5),
    ]


def test_each_source_is_within_one_block_of_target(plan):
    rows = plan.drop("document").collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in ROWS
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            target <= 3 * source_rows[0].source_size
            and abs(sum(row.taken for row in source_rows) - target) <= 16
        )


def test_samples_each_word_at_most_three_times_and_splits_few_documents(plan):
    rows = plan.drop("document").collect()
    for row in rows:
        sample_counts = Counter(
            pos for start, length in row.spans for pos in range(start, start + length)
        )
        assert sample_counts.total() == row.taken and all(
            pos < row.size and count <= 3 for pos, count in sample_counts.items()
        )
    assert (
        sum(any(span.words < row.size for span in row.spans) for row in rows) <= 2 * 14
    )


def test_mixed_documents_contain_planned_spans_and_preserve_columns(docs, plan):
    mixed_df = apply_mix_plan(plan)
    expected = [
        (row.doc_id, row.document.text.split()[start : start + length])
        for row in plan.collect()
        for start, length in row.spans
    ]
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        [
            (doc_id, text.split())
            for doc_id, text in collect_rows(mixed_df.select("doc_id", "text"))
        ],
        expected,
    )


def test_mix_depends_on_seed_but_not_partitioning(docs, weights, plan):
    def collect_allocations(plan_df):
        return Counter(collect_rows(plan_df.select("doc_id", "taken")))

    assert collect_allocations(
        plan_mix(docs.repartition(7), weights, shard_documents=40)
    ) == collect_allocations(plan)
    assert collect_allocations(
        plan_mix(docs, weights, shard_documents=40, seed=1)
    ) != collect_allocations(plan)


def test_empty_input_returns_empty_output(spark):
    assert apply_mix_plan(plan_mix(make_documents_df(spark, []), {})).isEmpty()
