import re
from functools import cache

import pytest

from clinimart.llm.license_templates import LICENSE_NOTICES, LICENSE_TEXTS
from clinimart.llm.licenses import LicenseScan, scan_licenses
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    generate_words,
)


@cache
def shingles(text: str | None) -> set[tuple]:
    return set(sliding_windows(tuple(re.findall(r"[^\W_]+", (text or "").lower())), 3))


def has_required_phrases(text: str, notice: str) -> bool:
    def normalize(value: str) -> str:
        return re.sub(r"[\W_]+", " ", f" {value.lower()} ")

    return all(
        normalize(phrase) in normalize(text)
        for phrase in re.findall("{{(.*?)}}", notice)
    )


def contained(text: str | None) -> tuple:
    doc_shingles, matches = shingles(text), []
    for name, notices in LICENSE_NOTICES.items():
        for notice, notice_shingles in zip(notices, map(shingles, notices)):
            if 100 * len(notice_shingles & doc_shingles) >= 80 * len(
                notice_shingles
            ) and has_required_phrases(text, notice):
                matches.append(
                    (-len(notice_shingles & doc_shingles) / len(notice_shingles), name)
                )
    if not matches:
        return [], None, None
    return sorted({name for _, name in matches}), min(matches)[1], -min(matches)[0]


@pytest.mark.parametrize(
    "scan", [LicenseScan(), LicenseScan(window=3, stride=2, band_rows=2)]
)
def test_license_scan_matches_brute_force(spark, scan):
    notices = [notice for texts in LICENSE_NOTICES.values() for notice in texts]
    texts = [
        *EDGE_CASE_TEXTS,
        *notices,
        "\n".join(notices),
        "all rights",
        "the MIT license is short",
    ]
    for seed, notice in enumerate(notices * 4):
        words = notice.upper().split() if seed % 2 else notice.split()
        edited_notice = apply_random_edits(words, seed, seed % 3)
        texts.append(
            " ".join(
                [
                    *generate_words(seed, seed),
                    edited_notice,
                    *generate_words(-seed, seed % 5),
                ]
            )
        )
    result = scan_licenses(documents(spark, texts), scan=scan)
    expected = dict(enumerate(map(contained, texts)))
    assert collect_by_doc_id(result, "licenses", "license", "containment") == expected
    assert any(
        containment and containment < 1 for _, _, containment in expected.values()
    )


def test_detects_full_license_texts_alongside_one_line_notices(spark):
    # Synthetic licenses, each about as long as the longest real ones.
    licenses = {f"made-up-{seed}": generate_words(seed, 5000) for seed in range(30)}
    notices = LICENSE_NOTICES | {
        name: [" ".join(words)] for name, words in licenses.items()
    }
    texts = [
        f"{' '.join(generate_words(50, 300))} {apply_random_edits(licenses['made-up-3'], 0, 250)} All rights reserved.",
        " ".join(licenses["made-up-29"][900:]),
        " ".join(licenses["made-up-29"][1100:]),
    ]
    assert collect_by_doc_id(
        scan_licenses(documents(spark, texts), notices), "licenses"
    ) == {
        0: (["LicenseRef-All-Rights-Reserved", "made-up-3"],),
        1: (["made-up-29"],),
        2: ([],),
    }


def test_default_templates_detect_spdx_tags_headers_and_full_texts(spark):
    # Synthetic documents containing real license wording.
    notices = {
        "// SPDX-License-Identifier: GPL-3.0": "GPL-3.0",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Permission to use, copy, modify, and distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.": "ISC",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License": "AGPL-3.0",
    }
    full_texts = {
        f"Intro. {text} The end.": name for name, (text,) in LICENSE_TEXTS.items()
    }
    # These texts also contain another license's one-line notice verbatim.
    embedded_licenses = {
        "LGPL-2.1": ["GPL-2.0"],
        "MPL-1.1": ["LicenseRef-All-Rights-Reserved"],
        "MPL-2.0": ["GPL-2.0"],
    }
    expected = [[name] for name in notices.values()]
    expected += [
        [*embedded_licenses.get(name, []), name] for name in full_texts.values()
    ]
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, [*notices, *full_texts])), "licenses"
    )
    assert [actual[doc_id][0] for doc_id in range(len(expected))] == expected


def test_each_default_notice_matches_only_its_own_license():
    for name, notices in LICENSE_NOTICES.items():
        assert [contained(notice)[0] for notice in notices] == [[name]] * len(notices)


def test_band_count_meets_miss_rate_for_shortest_template():
    scan = LicenseScan()
    assert (1 - 1 / scan.window) ** scan.bands([1, 300]) <= scan.miss_rate
    assert scan.bands([300]) < scan.bands([1]) < LicenseScan(band_rows=2).bands([1])


@pytest.mark.parametrize("notices", [{}, {"short": ["two words"]}])
def test_rejects_templates_without_shingles(spark, notices):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, ["text"]), notices)


def test_scan_avoids_python_udfs_and_tokenizes_each_text_once(spark):
    df = documents(spark, ["All rights reserved."] * 9).repartition(2)
    plan = scan_licenses(df)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    tokenize_nodes = [
        line for line in plan.splitlines() if "regexp_extract_all" in line
    ]
    assert len([line for line in tokenize_nodes if "template#" not in line]) == 1
