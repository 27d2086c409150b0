import textwrap

import pytest

from sightlake.llm import queries
from sightlake.llm.licenses import scan_licenses, train_license_model
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose

# Synthetic examples; none matches a template verbatim.
LICENSE_CASES = {
    "Copyright 2021 Example Ltd. All Rights Reserved": "proprietary",
    "// This library is released under the MIT licence, see the file beside it.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    " * The code is licensed under the Apache License, Version 2.0; have fun.": "apache",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
    "Our toolkit is licensed under the GNU Lesser General Public License.": "lgpl",
    "Photos by Kim, licensed under CC BY-NC 4.0 unless noted.": "cc-by-nc",
    "Photos by Kim, licensed under CC BY 4.0 unless noted.": "cc-by",
    f"{prose(1, 60)} Released under the BSD 3-Clause License. {prose(2, 60)}": "bsd",
    "This work is licensed under the Frobnicator Community License.": "unknown",
    "Licensed under the Eclipse Public License, version 2.": "unknown",
    "The general public may use the library, and any person can ask for a free copy of the work.": None,
    "They studied at MIT and now work on the source of an Apache project.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *((i, prose(i, 30)) for i in range(200))]
        )
    )


def test_classifies_corpus_notices_by_license_family(spark, corpus_dir, table):
    keywords = {
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
        "GNU": "gpl",
        "MIT L": "mit",
        "rights": "proprietary",
    }
    expected = {
        doc_id: ",".join(
            family for keyword, family in keywords.items() if keyword in text
        )
        or "none"
        for doc_id, text in table("documents", "doc_id", "text")
    }
    assert len(set(expected.values())) > 3
    assert (
        dict(
            queries.license_families(spark, corpus_dir)
            .select("doc_id", "license")
            .collect()
        )
        == expected
    )


def test_handles_unseen_wording_unknown_licenses_and_non_license_text(spark, model):
    text = "\r\n".join(["🙂", *LICENSE_CASES])
    notices = (
        scan_licenses(make_documents_df(spark, [(1, text)]), model).first().licenses
    )
    actual = {text[notice.start : notice.end]: notice.family for notice in notices}
    assert {
        paragraph: actual.get(paragraph) for paragraph in LICENSE_CASES
    } == LICENSE_CASES
    assert all(
        0 < notice.probability <= 1 and 0 <= notice.similarity <= 1
        for notice in notices
    )


def test_line_wrapped_notice_is_detected_as_one_span(spark, model):
    notice = (
        "This work is licensed under the GNU Lesser General Public License, version 3."
    )
    texts = [
        textwrap.indent(textwrap.fill(notice, width), " * ")
        for width in (20, 36, 45, 60)
    ]
    actual = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    assert all(
        [match[:3] for match in row.licenses] == [(0, len(row.text), "lgpl")]
        for row in actual
    )


def test_notices_on_adjacent_lines_are_not_merged(spark, model):
    text = "License: MIT\nLicense: GPL-3.0\nLicensed under the Apache License, Version 2.0.\nThe end"
    notices = (
        scan_licenses(make_documents_df(spark, [(1, text)]), model).first().licenses
    )
    assert [text[notice.start : notice.end] for notice in notices] == text.splitlines()[
        :3
    ]
    assert [notice.predicted for notice in notices] == ["mit", "gpl", "apache"]


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark, model):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (20, f"{prose(3, 12)}\n" * 20_000 + "All rights reserved.")],
    )
    actual = scan_licenses(
        docs_df.withColumnRenamed("row", "licenses"), model
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [
        (row.doc_id, notice.family) for row in actual for notice in row.licenses
    ] == [(20, "proprietary")]


def test_trains_on_custom_templates_with_empty_corpus(spark, no_docs):
    model = train_license_model(no_docs, {"house": ["For use inside this house only."]})
    assert scan_licenses(no_docs, model).collect() == []
    row = scan_licenses(
        make_documents_df(spark, [(1, "Hello\nFor use inside this house only")]), model
    ).first()
    assert [(notice.start, notice.family) for notice in row.licenses] == [(6, "house")]
