"""Test that held-out notices get the correct license family and ordinary prose gets none. All text is synthetic."""

import re

import pytest

from gistmill.llm import queries
from gistmill.llm.licenses import scan_licenses, train_license_model
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import corpora

HELD_OUT_NOTICES = {
    "Copyright (c) 2021 Example Ltd. This library is released under the MIT license.": "MIT",
    "The code in this folder is licensed under the Apache License, Version 2.0; see NOTICE.": "Apache",
    "Frob is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation; either version 2, or any later version.": "GPL",
    "Frob is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY 4.0.": "CC-BY",
    "Our maps are released under CC BY-SA 4.0.": "CC-BY-SA",
    "This page is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.": "CC-BY-NC",
    "© 2019 Example Press. All Rights Reserved.": "proprietary",
    "The author has dedicated this work to the public domain.": "public-domain",
    "The pub lost its license after the general public complained.": None,
    "Apache helicopters were distributed to three bases.": None,
    "A study by MIT was released on Monday.": None,
    "He reserved a table, and all of us knew our rights.": None,
    "Public transport is free for all under 18, but you may not use it at night without permission.": None,
    "Rivers carry silt.": None,
}
SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(corpora.create_df(spark, []))


def test_classifies_held_out_paragraphs(spark, model):
    actual = scan_licenses(
        corpora.create_df(spark, list(enumerate(HELD_OUT_NOTICES))), model
    ).collect()
    assert {row.text: row.licenses for row in actual} == {
        text: [family] * bool(family) for text, family in HELD_OUT_NOTICES.items()
    }


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    row = scan_licenses(
        corpora.create_df(spark, [(1, "See the GNU Affero General Public License")]),
        model,
    ).first()
    assert row.licenses == [] and [
        (notice.family, notice.confirmed) for notice in row.notices
    ] == [("AGPL", False)]


def test_query_detects_expected_licenses_in_sample(spark, sample_folder):
    result_df = queries.document_licenses(spark, sample_folder)
    assert not re.search("Python|Pandas|Arrow|UDF", get_physical_plan(result_df))
    expected = [
        (
            doc_id,
            [family for notice, family in SAMPLE_NOTICES.items() if notice in text],
        )
        for doc_id, text in corpora.stored(sample_folder, "documents", "doc_id", "text")
    ]
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, model):
    multi_license_text = (
        "Released under the MIT License.\n"
        + "free words " * 100_000
        + "\n\nAll rights reserved."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, multi_license_text),
        (None, multi_license_text),
        (None, "nothing"),
    ]
    result_df = scan_licenses(
        corpora.with_clashing_columns(corpora.create_df(spark, rows)), model
    )
    expected = [
        (1, [], []),
        (2, [], []),
        (None, [], []),
        *[(None, ["MIT", "proprietary"], [0, 3])] * 2,
    ]
    assert_rows_equal(
        result_df.select("doc_id", "licenses", "notices.paragraph"), expected
    )
    corpora.assert_extra_columns_preserved(result_df)
    assert scan_licenses(corpora.create_df(spark, []), model).collect() == []
