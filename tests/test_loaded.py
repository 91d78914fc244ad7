"""Tests for column pruning, filter pushdown and shuffle counts in views of the loaded tables."""

import re

import pytest

from bannerlake.plans.loaded import Loaded
from tests.comparing import get_query_plan


@pytest.fixture(scope="module")
def loaded(inputs) -> Loaded:
    return Loaded(*inputs["sample"])


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):string", re.search(r"ReadSchema: .*", plan)[0]))


def test_tiebreakers_after_last_requested_column_are_pruned(loaded):
    required_columns = {"banner_id", "user_id", "event_timestamp", "is_clicked"}
    assert get_scanned_columns(get_query_plan(loaded.impressions())) == required_columns
    assert get_scanned_columns(
        get_query_plan(loaded.impressions("placement"))
    ) == required_columns | {"campaign_id", "placement"}


def test_impressions_need_one_shuffle_and_other_fact_tables_need_none(loaded):
    fact_dfs = (loaded.impressions("geo"), loaded.installs(), loaded.actions())
    assert [
        len(re.findall(r"\(\d+\) Exchange", get_query_plan(df))) for df in fact_dfs
    ] == [1, 0, 0]


def test_null_user_id_filter_is_pushed_down(loaded):
    assert "PushedFilters: [IsNotNull(user_id)]" in get_query_plan(loaded.actions())
