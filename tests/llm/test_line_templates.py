"""Tests that lines whose template recurs across documents are dropped and all other content is preserved."""

from collections.abc import Sequence
from itertools import product
from random import Random

import pytest

from bannerlake.llm import line_templates
from bannerlake.llm.line_templates import TemplateTree, drop_template_lines
from bannerlake.llm.working import ScratchTables
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpus import make_documents_df, random_prose, random_sentence

RANDOM = Random(0)
PARAGRAPH = random_sentence(RANDOM, 80).split()
NAMES = ["ann", "bo", "cyd", "dee"]

# Synthetic boilerplate: each function returns a document-specific variant of one line.
BOILERPLATE_LINES = [
    lambda doc_id: "Accept all cookies" + " " * doc_id,
    lambda doc_id: f"{doc_id} Served in {doc_id * 7}ms by 10.0.0.{doc_id} for {NAMES[doc_id]}@mail.example",
    lambda doc_id: f"Posted by {NAMES[doc_id]} in the {NAMES[doc_id // 2]} section of our forum",
    lambda doc_id: " ".join([*PARAGRAPH[:40], NAMES[doc_id], *PARAGRAPH[41:]]),
]
RETAINED_LINES = [
    lambda doc_id: f"Posted by {random_sentence(Random(doc_id), 8)}",
    lambda doc_id: f"{doc_id} {doc_id + 1} 3.5",
    lambda doc_id: (
        "Only two documents say this" if doc_id < 2 else f"Dear reader {NAMES[doc_id]}"
    ),
    lambda doc_id: "",
    lambda doc_id: " \t",
]
BODIES = [
    [make_line(doc_id) for make_line in RETAINED_LINES] + [random_prose(RANDOM, 5)]
    for doc_id in range(4)
]
TEXTS = [
    "\n".join([make_line(doc_id) for make_line in BOILERPLATE_LINES] + BODIES[doc_id])
    for doc_id in range(4)
]
LONG_DOC_LINES = [random_sentence(RANDOM) for _ in range(3000)]
# Each row is (doc_id, input text, expected text).
EDGE_CASE_ROWS = [
    (10, None, None),
    (11, "", ""),
    (12, "Accept all cookies\r", ""),
    (13, "Chorus line\n" * 5, "Chorus line\n" * 5),
    (14, "\nAccept all cookies\n".join(LONG_DOC_LINES), "\n".join(LONG_DOC_LINES)),
    (15, "word " * 50_000 + "x" * 50_000, "word " * 50_000 + "x" * 50_000),
    *[(16, "A repeated row", "A repeated row")] * 3,
    (
        None,
        "Accept all cookies\nOnly two documents say this",
        "Only two documents say this",
    ),
]
ROWS = [*enumerate(TEXTS), *(row[:2] for row in EDGE_CASE_ROWS)]


def test_drops_recurring_templates_and_preserves_other_content(
    spark_without_broadcasts,
):
    docs = make_documents_df(spark_without_broadcasts, ROWS)
    cleaned_df = drop_template_lines(docs)
    rows = cleaned_df.collect()
    expected = [
        *enumerate(map("\n".join, BODIES)),
        *((doc_id, expected_text) for doc_id, _, expected_text in EDGE_CASE_ROWS),
    ]
    assert_same_rows([(row.doc_id, row.text) for row in rows], expected)
    dropped = {row.doc_id: row.dropped_lines for row in rows}
    assert (dropped[0], dropped[10], dropped[14][:3]) == ([0, 1, 2, 3], [], [1, 3, 5])
    assert cleaned_df.columns == docs.columns and {row.template for row in rows} == {
        "extra"
    }


def test_keep_first_preserves_template_in_first_document(spark):
    cleaned_df = drop_template_lines(
        make_documents_df(spark, ROWS[:4]), keep_first=True
    ).select("doc_id", "text")
    assert_same_rows(cleaned_df, enumerate([TEXTS[0], *map("\n".join, BODIES[1:])]))


def replace_words(words: list[str], positions: Sequence[int], replacement: str) -> str:
    return " ".join(
        replacement if pos in positions else word for pos, word in enumerate(words)
    )


@pytest.mark.parametrize("leaf_size", [50, 600])
def test_drops_long_template_with_scattered_variable_tokens(
    spark_without_broadcasts, leaf_size
):
    words = random_sentence(Random(1), 100).split()
    names = ["".join(letters) for letters in product("abcdefghij", repeat=3)][
        :leaf_size
    ]
    rows = [
        (doc_id, replace_words(words, range(8, 100, 16), name))
        for doc_id, name in enumerate(names)
    ]
    cleaned_df = drop_template_lines(make_documents_df(spark_without_broadcasts, rows))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, "") for doc_id in range(leaf_size)],
    )


def test_constant_token_threshold_is_exact_for_long_lines(spark):
    positions = range(3, 100, 3)
    at_threshold = [
        replace_words(random_sentence(Random(1), 100).split(), positions[:30], name)
        for name in NAMES
    ]
    below_threshold = [
        replace_words(random_sentence(Random(2), 100).split(), positions[:31], name)
        for name in NAMES
    ]
    cleaned_df = drop_template_lines(
        make_documents_df(spark, list(enumerate(at_threshold + below_threshold)))
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), enumerate([""] * 4 + below_threshold)
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_template_frequency_counts_all_matching_documents(spark, keep_first):
    words, other_words, rare_words = (
        random_sentence(Random(seed), 10).split() for seed in range(3)
    )
    copies_and_variants = [" ".join(words)] * 3 + [
        replace_words(words, [pos], "x" * pos) for pos in range(2, 10)
    ]
    variants_only = [replace_words(other_words, [pos], "x" * pos) for pos in (3, 5, 8)]
    rare_rows = [
        (
            20,
            replace_words(rare_words, [3], "ann")
            + "\n"
            + replace_words(rare_words, [5], "bo"),
        ),
        (21, " ".join(rare_words)),
    ]
    rows = list(enumerate(copies_and_variants + variants_only))
    cleaned_df = drop_template_lines(
        make_documents_df(spark, rows + rare_rows), keep_first=keep_first
    )
    expected = [
        (doc_id, text if keep_first and doc_id in (0, len(copies_and_variants)) else "")
        for doc_id, text in rows
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected + rare_rows)


def test_near_duplicate_cluster_does_not_cause_join_explosion(spark, monkeypatch):
    row_counts = []
    original_store = ScratchTables.store

    def store_and_count(tables, name, df):
        stored_df = original_store(tables, name, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchTables, "store", store_and_count)
    words = random_sentence(Random(1), 100).split()
    names = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    rows = [
        (doc_id, replace_words(words, [2 + doc_id % 98], name))
        for doc_id, name in enumerate(names)
    ]
    cleaned_df = drop_template_lines(make_documents_df(spark, rows))
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(doc_id, "") for doc_id, _ in rows]
    )
    assert max(row_counts) <= len(rows)


def test_staged_matching_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "_TRIAL_SIZES", (4, 16, None))
    rng = Random(3)
    words = random_sentence(Random(1), 20).split()
    names = ["".join(letters) for letters in product("wxyz", repeat=3)]
    rows = [
        (doc_id, replace_words(words, rng.sample(range(2, 20), 4 + doc_id % 3), name))
        for doc_id, name in enumerate(names)
    ]
    docs = make_documents_df(spark, rows)
    tree = TemplateTree()
    lines = tree.generalize(tree.parse(docs)).join(tree.parse(docs), "shape").collect()
    matched = [
        [
            line.key.doc_id
            for line in lines
            if set(template.constants) <= set(line.slots)
        ]
        for template in lines
    ]
    recurring = [ids for ids in matched if len(ids) >= 3]
    dropped_ids = {doc_id for ids in recurring for doc_id in ids} - set(
        map(min, recurring)
    )
    cleaned_df = drop_template_lines(docs, keep_first=True)
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, "" if doc_id in dropped_ids else text) for doc_id, text in rows],
    )
    assert dropped_ids and len(recurring) < len(matched)


def test_handles_empty_input_and_plan_has_no_python_udfs(spark):
    docs = make_documents_df(spark, [])
    cleaned_df = drop_template_lines(docs)
    plans = get_query_plan(cleaned_df) + get_query_plan(
        TemplateTree().generalize(TemplateTree().parse(docs))
    )
    assert cleaned_df.isEmpty() and "Python" not in plans and "InArrow" not in plans


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="two documents"):
        drop_template_lines(make_documents_df(spark, []), min_documents=1)
