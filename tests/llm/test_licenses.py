import random
import re

import pytest

from feedlens.llm.license_expressions import evaluate, to_postfix
from feedlens.llm.licenses import NOTICES, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, lower


def test_to_postfix_respects_operator_precedence():
    assert (
        to_postfix("a or b and c with d or (e or f) and g */")
        == "a b c d with and or e f or g and or".split()
    )


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("mit or gpl-2.0+", {"mit", "gpl"}, 0.2),
        ("mit or apache-2.0 and agpl-3.0-or-later", {"mit", "apache", "agpl"}, 0.2),
        ("(mit or apache-2.0) and agpl-3.0-only", {"mit", "apache", "agpl"}, 0.7),
        ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, 0.4),
        ("gplv3 with font-exception-2.0", {"gpl"}, 0.6),
        ("cc-by-nc-sa-4.0 or cc0-1.0.", {"cc-by-nc", "public-domain"}, 0.0),
        ("mit\nand gpl-3.0", {"mit"}, 0.2),
        pytest.param(
            "(" * 5_000 + "0bsd" + ")" * 5_001, {"bsd"}, 0.2, id="deeply nested"
        ),
        *(
            (text, {"unknown"}, 0.9)
            for text in [
                "mitre",
                "",
                "(mit",
                "mit or",
                "and mit",
                "(mit or isc) with x",
            ]
        ),
    ],
)
def test_evaluate_returns_expected_labels_and_restriction(
    expression, labels, restriction
):
    assert evaluate(expression)[:2] == (labels, restriction)


def test_finds_all_occurrences_of_each_notice_phrase(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "nc",
        "All rights",
        "reserved",
        "general\npublic",
        "License",
        "é",
        "lesser",
        "x",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "_", ", ", ""]) for _ in range(80)
        )
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "word " * 100_000 + "all rights reserved"]
    for text, row in zip(
        texts, collect_sorted(scan_licenses(documents(spark, texts))), strict=True
    ):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        expected = {
            (start, phrase)
            for phrase, phrase_tokens in zip(NOTICES, map(str.split, NOTICES))
            for start, token in enumerate(tokens)
            if token == phrase_tokens[0]
            and tokens[start : start + len(phrase_tokens)] == phrase_tokens
        }
        assert (
            row.n_words,
            {(notice.word, notice.phrase) for notice in row.notices},
        ) == (len(tokens), expected)
        assert row.labels == sorted({NOTICES[phrase] for _, phrase in expected})


def test_strictest_standalone_notice_determines_restriction(spark):
    cases = {
        "é 🙂 /* SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT */": 0.2,
        "SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: (MPL-2.0)": 0.4,
        "Under the GNU Lesser General Public License.": 0.4,
        "MIT License. All rights reserved.": 1.0,
        "SPDX-License-Identifier:": 0.9,
        "No terms here.": 0.0,
    }
    assert [
        row.restriction
        for row in collect_sorted(scan_licenses(documents(spark, cases)))
    ] == list(cases.values())
