"""Tests for license detection on injected notices, held-out wording and hard negatives."""

from itertools import pairwise

import numpy as np
import pytest

from tallyshelf.llm import queries
from tallyshelf.llm.license_model import LicenseModel, words_of
from tallyshelf.llm.license_notices import NOTICES
from tallyshelf.llm.licenses import fit_license_model, scan_licenses
from tests.helpers import collect_rows, values
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    read_sample_rows,
)

SYNTHETIC_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
    "All rights reserved.": "all-rights-reserved",
}

STANDARD_NOTICES = {
    "Released under the MIT License": "mit",
    "This project is licensed under the terms of the MIT license": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Apache License 2.0": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Distributed under the BSD 3-Clause License": "bsd",
    "Use of this source code is governed by a BSD-style license": "bsd",
    "SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "Licensed under the GNU General Public License, version 3": "gpl",
    "Released under the GNU GPL": "gpl",
    "SPDX-License-Identifier: GPL-2.0": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License": "gpl",
    "Licensed under the GNU Lesser General Public License": "lgpl",
    "Released under the GNU LGPL": "lgpl",
    "SPDX-License-Identifier: LGPL-2.1": "lgpl",
    "This library is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU Lesser General Public License": "lgpl",
    "Licensed under the GNU Affero General Public License, version 3": "agpl",
    "SPDX-License-Identifier: AGPL-3.0": "agpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU Affero General Public License": "agpl",
    "Licensed under the Mozilla Public License 2.0": "mpl",
    "SPDX-License-Identifier: MPL-2.0": "mpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Available under CC BY 3.0": "cc-by",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Text is available under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc",
    "Licensed under CC BY-NC-ND 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives License": "cc-by-nd",
}

# Synthetic examples written for this test.
HELD_OUT_NOTICES = {
    "Our code is released under the MIT licence, see the file COPYING.": "mit",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "It is distributed under the GNU General Public License, version 2 or later.": "gpl",
    "Available under the GNU Lesser General Public License v3.": "lgpl",
    "This program is free software; you can redistribute it\n * and/or modify it under the\n"
    " * terms of the GNU Affero General Public License.": "agpl",
    "Photo licensed under CC BY-SA 3.0": "cc-by-sa",
    "Figures are licensed under CC BY 4.0 unless noted.": "cc-by",
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED": "all-rights-reserved",
    "MIT License": "mit",
    "License: MIT": "mit",
    "Licensed under GPLv3.": "gpl",
    "Released under the BSD License.": "bsd",
    "Released under the Apache License.": "apache",
    "The manual is covered by the GNU Free Documentation License 1.3.": "gfdl",
    "Licensed under the Eclipse Public License 2.0": "unknown",
    "Distributed under the Boost Software License, Version 1.0.": "unknown",
    "SPDX-License-Identifier: ISC": "unknown",
    "The general told the public that his license had expired.": "unknown",
    "Licensed under the Zorblat Community License.": "unknown",
    "Er kam mit dem Zug, und alle Plätze waren reserviert.": "unknown",
    "An Apache helicopter was released to the museum.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> LicenseModel:
    rows = [
        *make_edge_case_documents(),
        *((n, generate_prose(n, 99)) for n in range(99)),
    ]
    return fit_license_model(create_documents_df(spark, rows))


def test_classifies_notices_and_labels_hard_negatives_unknown(spark, model):
    known_notices = {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    known_notices |= STANDARD_NOTICES
    texts = list(known_notices | HELD_OUT_NOTICES)
    rows = [
        (n, f"{generate_prose(n, 44)}\n{text}\n{generate_prose(n, 9)}")
        for n, text in enumerate(texts)
    ]
    actual = values(
        scan_licenses(create_documents_df(spark, rows), model), "doc_id", "license"
    )
    assert {
        texts[doc_id]: family for doc_id, family in actual
    } == known_notices | HELD_OUT_NOTICES


def test_scans_all_paragraphs_and_prefers_license_over_all_rights_reserved(
    spark, model
):
    text = f"All rights reserved.\n{generate_prose(1, 44 * 500)}\nSPDX-License-Identifier: MIT"
    (row,) = collect_rows(scan_licenses(create_documents_df(spark, [(1, text)]), model))
    assert (row["license"], row["licenses"]) == ("mit", ["all-rights-reserved", "mit"])
    matches = [
        (finding["paragraph"], finding["template_match"]) for finding in row["findings"]
    ]
    assert matches == [(0, 1), (501, 1)]
    assert 0.8 < row["probability"] <= 1


def find_licenses_reference(model: LicenseModel, text: str) -> list[tuple]:
    findings = []
    for paragraph_index, paragraph in enumerate(text.split("\n")):
        words = [word if word in model.grams else "?" for word in words_of(paragraph)]
        feature_ids = set(
            map(model.grams.get, [*words, *map(" ".join, pairwise(words))])
        ) - {None}
        exp_logits = np.exp(
            model.bias + sum(model.weights[feature_id] for feature_id in feature_ids)
        )
        if best_class := exp_logits.argmax():
            template_match = max(
                model.rarity[[*feature_ids.intersection(template)]].sum()
                / model.rarity[template].sum()
                for template in model.templates[best_class]
            )
            findings.append(
                (
                    paragraph_index,
                    model.families[best_class],
                    exp_logits[best_class] / exp_logits.sum(),
                    template_match,
                )
            )
    return findings


def test_scan_matches_reference_implementation(spark, model):
    notices = [text for text in STANDARD_NOTICES | HELD_OUT_NOTICES if "\n" not in text]
    lines = (
        f"{generate_prose(n, n % 5)} {notice} {generate_prose(n, n % 3)}"
        for n, notice in enumerate(notices)
    )
    text = "\n".join(lines)
    (row,) = collect_rows(scan_licenses(create_documents_df(spark, [(1, text)]), model))
    actual = [tuple(finding.values())[:4] for finding in row["findings"]]
    assert actual == [
        pytest.approx(expected, abs=2e-3)
        for expected in find_licenses_reference(model, text)
    ]


def test_first_license_takes_precedence(spark, model):
    notices = [
        "GNU LESSER GENERAL PUBLIC LICENSE",
        "Licensed under the GNU General Public License",
    ]
    rows = list(enumerate(["\n".join(notices), "\n".join(notices[::-1])]))
    result_df = scan_licenses(create_documents_df(spark, rows), model)
    assert values(result_df, "doc_id", "license") == [(0, "lgpl"), (1, "gpl")]


def test_edge_case_documents_have_unknown_license(spark, model):
    rows = [*make_edge_case_documents(), *enumerate(generate_edge_case_texts(50, 100))]
    actual = values(
        scan_licenses(create_documents_df(spark, rows), model),
        "doc_id",
        "license",
        "probability",
    )
    assert actual == sort_rows((doc_id, "unknown", None) for doc_id, _ in rows)


def test_model_weights_are_sparse(model):
    assert np.mean(model.weights == 0) > 0.5


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).isEmpty()


def test_scans_sample_corpus_without_python_udfs_or_joins(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert values(result_df, "doc_id", "licenses") == [
        (
            doc_id,
            sorted(
                family for notice, family in SYNTHETIC_NOTICES.items() if notice in text
            ),
        )
        for doc_id, text in sorted(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "RDD", "Join")
    )
