from __future__ import annotations

import pyarrow as pa
import pytest

from guarded_lake.llm.licenses.notices import (
    PREFILTER_PATTERN,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from guarded_lake.llm.licenses.scan import (
    MIN_SIMILARITY,
    LicenseScanner,
    find_license_notices,
    license_notices,
    scan_licenses,
)
from guarded_lake.llm.licenses.wording import normalise_words
from tests.llm.support import index_by_id, generate_text, table
from tests.support import to_multiset, table_rows

SCANNER = LicenseScanner(STANDARD_TEMPLATES, PREFILTER_PATTERN, MIN_SIMILARITY)


def detect_licenses(text: str) -> list[str]:
    return [finding["license"] for finding in SCANNER.scan(text)]


def test_each_template_matches_only_its_license_at_correct_offsets():
    for seed, template in enumerate(STANDARD_TEMPLATES * 3):
        text = f"{generate_text(seed, 90, 'south')}\n{template.wording}\n{generate_text(seed, 90)}"
        (finding,) = SCANNER.scan(text)
        assert (finding["license"], finding["similarity"]) == (template.license, 1)
        assert (
            text[finding["start"] : finding["end"]] == template.wording.rstrip(".")
            and finding["saved_bytes"] > 0
        )


def test_reports_missing_and_added_words():
    (finding,) = SCANNER.scan(
        "# THIS IS free and\n# unencumbered code, released into the the public domain"
    )
    assert (finding["license"], finding["missing"], finding["added"]) == (
        "Unlicense",
        ["software"],
        ["code", "the"],
    )


@pytest.mark.parametrize(
    "text",
    [
        "This is not licensed under the MIT License.",
        "Licensed under the GNU General Public License, version 4.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This is not available under CC BY 4.0, and was never published under CC0 1.0.",
        "My driving license expired at MIT, and all seats were reserved.",
    ],
)
def test_similar_wording_produces_no_false_positives(text):
    assert detect_licenses(text) == []


def test_detects_all_consecutive_notices():
    templates = STANDARD_TEMPLATES * 2
    assert detect_licenses("\n".join(template.wording for template in templates)) == [
        template.license for template in templates
    ]


# The notices and the company are fictional test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "SPDX-License-Identifier: LGPL-2.1-or-later\nCopyright (C) 2020 Acme Inc. All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "SPDX-License-Identifier: EPL-2.0\nCopyright (C) 2020 Acme Inc. All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "Released under the MIT License. "
            "Parts are licensed under the GNU Lesser General Public License, version 2.1.",
            "MIT",
        ),
        (
            "Licensed under the Zlib License. Released under the Zlib License. Offered under the MIT License.",
            "MIT",
        ),
    ],
)
def test_unknown_license_does_not_mask_adjacent_notice(text, expected):
    for padded in [
        text,
        *[
            f"{generate_text(seed, 90)}\n{text}\n{generate_text(seed, 90, 'south')}"
            for seed in range(20)
        ],
    ]:
        assert detect_licenses(padded) == [expected]


def test_notice_at_block_end_does_not_mask_earlier_notice():
    for gap in range(130):
        text = f"Offered under the MIT License. {generate_text(gap, gap)} Licensed under the MIT License. {generate_text(0, 9)}"
        assert detect_licenses(text) == ["MIT", "MIT"]
        assert detect_licenses(text.replace("Offered under", "Licensed by")) == [
            "MIT",
            "MIT",
        ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Content is available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Published under CC0 1.0", "CC0-1.0"),
        ("Released under CC0 1.0", "CC0-1.0"),
        ("Shared under _CC BY-ND 4.0_", "CC-BY-ND-4.0"),
        (
            "Offered under a Creative Commons Attribution-NonCommercial 4.0",
            "CC-BY-NC-4.0",
        ),
        (
            "Once licensed under CC BY 3.0 or released under CC BY 2.0, now shared under CC BY 4.0",
            "CC-BY-4.0",
        ),
    ],
)
def test_detects_creative_commons_notices_with_alternative_verbs(text, expected):
    for findings in SCANNER.scan_all(
        pa.array([text, f"{generate_text(1, 200)} {text} {generate_text(2, 200)}"])
    ).to_pylist():
        assert [finding["license"] for finding in findings] == [expected]


def test_prefilter_has_no_false_negatives_after_word_substitution():
    texts = []
    for template in STANDARD_TEMPLATES:
        words = normalise_words(template.wording)
        for replaced_words in [
            *({word} for word in words),
            {"permission", "copyright"},
        ]:
            texts.append(
                " ".join("other" if word in replaced_words else word for word in words)
            )
    unfiltered_scanner = LicenseScanner(STANDARD_TEMPLATES, ".", MIN_SIMILARITY)
    assert (
        SCANNER.scan_all(pa.array(texts)).to_pylist()
        == unfiltered_scanner.scan_all(pa.array(texts)).to_pylist()
    )


def test_scan_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = (
        generate_text(1, 100_000)
        + " Released under the MIT Licence. All rights reserved."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "licensed under cc0 1.0"),
        (None, "licensed under cc0 1.0"),
    ]
    expected = [
        (1, None),
        (2, None),
        (3, "LicenseRef-All-Rights-Reserved,MIT"),
        (None, "CC0-1.0"),
        (None, "CC0-1.0"),
    ]
    assert to_multiset(
        scan_licenses(table(spark, rows)), "doc_id", "licenses"
    ) == to_multiset(expected)
    assert scan_licenses(table(spark, [])).collect() == []


def test_rejects_template_without_prefilter_keyword():
    with pytest.raises(ValueError, match="cue"):
        find_license_notices("text", [LicenseTemplate("Own", "Do as you please", ())])


def test_rejects_template_whose_only_prefilter_keyword_is_optional(spark):
    with pytest.raises(ValueError, match="essential"):
        find_license_notices(
            "text",
            [
                LicenseTemplate(
                    "Own", "Licensed to do as you please", ("as you please",)
                )
            ],
        )


def test_corpus_findings_match_license_lines_exactly(spark, corpus):
    license_by_line = {
        "Apache License, Version 2.0": "Apache-2.0",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "under the MIT License": "MIT",
    }
    rows_by_id = index_by_id(license_notices(spark, corpus))
    for doc in table_rows(corpus, "documents"):
        assert (rows_by_id[doc["doc_id"]].licenses or "") == ",".join(
            license_by_line[line] for line in license_by_line if line in doc["text"]
        )
