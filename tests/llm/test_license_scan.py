"""License scanning tests. The documents containing license notices are synthetic."""

import random

import pyarrow as pa
import pytest

from featureworks.llm import queries
from featureworks.llm.license_scan import ScanSettings, TemplateIndex, scan_licenses
from featureworks.llm.license_templates import TEMPLATES, LicenseTemplate
from featureworks.sources.storage import create_small_df
from tests.llm.brute_force import plain_words, ngrams
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support import assert_same_rows, get_final_plan, read_input


def test_each_template_matches_only_its_own_license_at_any_offset():
    cases = [
        (template, offset) for template in TEMPLATES for offset in (0, 1, 2, 3, 37, 200)
    ]
    texts = [
        f"{generate_text(offset, offset)} {template.text.upper()} {generate_text(0, offset % 3)}"
        for template, offset in cases
    ]
    for matches, (template, offset) in zip(
        TemplateIndex(TEMPLATES, ScanSettings()).scan(pa.array(texts)), cases
    ):
        span = (offset, offset + len(plain_words(template.text)))
        assert [tuple(match.values()) for match in matches] == [
            (template.license, template.category, 1.0, *span)
        ]


def test_edited_notices_match_iff_containment_meets_threshold():
    rng = random.Random(0)
    templates = [
        LicenseTemplate(str(n), "permissive", generate_text(f"license{n}", 3 + n * n))
        for n in range(20)
    ]
    texts, expected = [], []
    for seed in range(400):
        template = rng.choice(templates)
        notice = apply_random_edits(
            template.text, seed, rng.randint(0, len(template.text.split()) // 6)
        )
        texts.append(
            f"{generate_text(seed, rng.randrange(500))} {notice} {generate_text(-seed, rng.randrange(50))}"
        )
        template_shingles, doc_shingles = (
            set(ngrams(plain_words(text), 3)) for text in (template.text, texts[-1])
        )
        expected.append(
            [
                (
                    template.license,
                    len(template_shingles & doc_shingles) / len(template_shingles),
                )
            ]
            if 5 * len(template_shingles & doc_shingles) >= 4 * len(template_shingles)
            else []
        )
    matches_per_doc = TemplateIndex(templates, ScanSettings()).scan(pa.array(texts))
    assert [
        [(match["license"], match["containment"]) for match in matches]
        for matches in matches_per_doc
    ] == expected
    assert 100 < sum(map(len, expected)) < 350


def test_detects_notices_in_supplied_documents(spark, supplied):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "MIT": "the MIT License",
    }
    notices |= {
        "GPL-3.0": "GNU General Public License, version 3",
        "all-rights-reserved": "All rights reserved",
    }
    texts = (
        (row[0], " ".join(row[1].lower().split()))
        for row in read_input(supplied, "documents")
    )
    expected = [
        (
            doc_id,
            sorted(name for name, notice in notices.items() if notice.lower() in text),
        )
        for doc_id, text in texts
    ]
    result_df = queries.document_licenses(spark, supplied).select("doc_id", "licenses")
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_final_plan(result_df)


def test_category_is_most_restrictive_match_or_null(spark):
    dual_license_text = (
        f"Released under the MIT\nlicense. {generate_text(0, 50_000)} (CC-BY-NC-SA 4.0)"
    )
    rows = [
        (None, dual_license_text, 1),
        (None, dual_license_text, 1),
        (1, None, 1),
        (2, "", 1),
        (3, "All rights", 1),
        (4, "reserved", 1),
    ]
    result_df = scan_licenses(
        create_small_df(spark, rows, "doc_id bigint, text string, category int")
    ).drop("matches")
    licensed_row = (None, ["CC-BY-NC-SA-4.0", "MIT"], "non_commercial")
    assert_same_rows(
        result_df,
        [licensed_row, licensed_row, *((doc_id, [], None) for doc_id in range(1, 5))],
    )


def test_rejects_template_shorter_than_shingle():
    with pytest.raises(ValueError, match="needs 3 words"):
        TemplateIndex([LicenseTemplate("x", "permissive", "two words")], ScanSettings())
