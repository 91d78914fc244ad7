"""Tests for license detection based on sentence order. The notices and copyright holders are synthetic."""

from random import Random

import pytest

from bannerlake.llm.licenses import scan_licenses
from tests.comparing import get_query_plan
from tests.llm.corpus import make_documents_df, random_prose

BSD = """/*
 * Copyright (c) 2020 Example Owner. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. The owner's name may not be used to endorse or promote products derived from this software.\n"
MIT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
PROSE = random_prose(Random(0), 4000)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    BSD + SOURCE_CLAUSE + BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD + BINARY_CLAUSE + SOURCE_CLAUSE: (["All-Rights-Reserved"], "proprietary"),
    MIT
    + "# The above copyright notice and this permission notice shall be included.": (
        ["MIT"],
        "permissive",
    ),
    MIT + '# THE SOFTWARE IS PROVIDED "AS IS".': (["MIT-0"], "permissive"),
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
    " by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR GPL-2.0+\nint isc;": (
        ["MIT", "GPL-2.0-or-later"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under the Example Source License.": (["Unknown"], "unknown"),
    "This text was dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "This file is governed by the MPL 2.0.": (["MPL-2.0"], "weak_copyleft"),
    "Subject to the terms of the EPL 2.0.": (["EPL-2.0"], "weak_copyleft"),
    "Covered by Apache 2.0.": (["Apache-2.0"], "permissive"),
    MIT + '# THE WORK IS PROVIDED "AS IS".': (["MIT-0"], "permissive"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "The GPL and the MIT License are often compared.": ([], "none"),
    "Kaffee mit Milch\nLicensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    f"{PROSE}\nReleased under the MIT License.\n{PROSE} Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    PROSE: ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}
ROWS = [
    *enumerate(NOTICES),
    (4, "All rights reserved."),
    (None, "All rights reserved."),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(make_documents_df(spark, ROWS)).collect()


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_licenses_and_category(scanned, number):
    row = next(row for row in scanned if row.doc_id == number)
    assert (row.licenses, row.category) == list(NOTICES.values())[number]


def test_preserves_row_count_and_sentence_order(scanned):
    sentence_ids_by_doc = {row.doc_id: row.sentence_ids for row in scanned}
    assert len(scanned) == len(ROWS) and sentence_ids_by_doc[None] == [
        "all-rights-reserved"
    ]
    assert sentence_ids_by_doc[7] == [
        "copyright",
        "all-rights-reserved",
        "bsd-grant",
        "bsd-binary",
        "bsd-source",
    ]


def test_keyword_prefilter_does_not_change_results(spark, scanned, monkeypatch):
    monkeypatch.setattr("bannerlake.llm.licenses.KEYWORDS", ("",))
    assert sorted(
        scan_licenses(make_documents_df(spark, ROWS)).collect(), key=str
    ) == sorted(scanned, key=str)


def test_handles_empty_input_and_plan_has_no_python_udfs_or_shuffles(spark, inputs):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    plan = get_query_plan(
        scan_licenses(
            spark.read.parquet(f"{inputs['sample'].folder}/documents.parquet")
        )
    )
    assert not [node for node in ("Python", "InArrow", "Exchange") if node in plan]
