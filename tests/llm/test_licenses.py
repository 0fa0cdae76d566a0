"""Test that LSH banding finds every notice that a brute-force window-template comparison would."""

import random

import pytest

from skyledger.llm import queries
from skyledger.llm.license_templates import TEMPLATES
from skyledger.llm.licenses import MatchConfig, scan_licenses
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    load_sample_texts,
)

MIT = "Released under the MIT License"


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_band_count_is_minimal_for_false_negative_bound(similarity):
    n_bands = MatchConfig().n_bands(similarity)
    band_miss_prob = 1 - similarity**2
    assert band_miss_prob**n_bands <= 1e-6 < band_miss_prob ** (n_bands - 1)


def test_distinguishes_similar_templates_at_any_offset(spark):
    rows, expected = [], []
    for n, (name, template) in enumerate(TEMPLATES):
        prefix = " ".join(generate_words(n, 3 * n)) + " é\n"
        rows.append(
            (
                n,
                f"{prefix}{template.upper()}\n{' '.join(generate_words(-n, n % 3 * 9))}",
            )
        )
        expected.append((n, name, 1.0, len(prefix), template.upper().rstrip(".:")))
    assert to_multiset(
        scan_licenses(make_documents_df(spark, rows)).collect()
    ) == to_multiset(expected)


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    def trigrams(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    templates = {
        f"made-up-{size}": generate_words(size, size)
        for size in (9, 18, 27, 54, 55, 130, 700)
    }
    rows, expected = [], []
    for n in range(280):
        name, words = rng.choice(list(templates.items()))
        notice = list(words)
        for _ in range(rng.randint(0, len(words) // 9 + 1)):
            position = rng.randrange(len(notice))
            notice[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        rows.append(
            (
                n,
                " ".join(
                    generate_words(1000 + n, n) + notice + generate_words(2000 + n, 40)
                ),
            )
        )
        containment = len(trigrams(notice) & trigrams(words)) / len(trigrams(words))
        expected += [(n, name, containment)] * (containment >= 0.8)
    template_texts = [(name, " ".join(words)) for name, words in templates.items()]
    matches = scan_licenses(make_documents_df(spark, rows), template_texts)
    assert 100 < len(expected) < 260
    assert to_multiset(row[:3] for row in matches.collect()) == to_multiset(expected)


def test_scattered_shingles_do_not_match(spark):
    filler = " ".join(generate_words(1, 30))
    text = f"released under the {filler} under the MIT {filler} the MIT license"
    assert scan_licenses(make_documents_df(spark, [(1, text)])).isEmpty()


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(1, 60_000))
    rows = [
        (None, MIT),
        (1, MIT),
        (1, MIT),
        (2, f"{MIT}. {long_text} All rights reserved. {MIT}"),
    ]
    matches = scan_licenses(
        make_documents_df(spark, rows + make_edge_case_rows())
    ).select("doc_id", "license")
    assert to_multiset(matches.collect()) == to_multiset(
        [
            (None, "MIT"),
            *[(1, "MIT"), (2, "MIT")] * 2,
            (2, "LicenseRef-All-Rights-Reserved"),
        ]
    )


def test_empty_documents_or_templates_return_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert scan_licenses(make_documents_df(spark, [(1, MIT)]), []).isEmpty()


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [("MIT", "MIT License")])


def test_finds_notices_in_sample_corpus(spark, sample_dir):
    notices = {
        "MIT": MIT,
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    texts = load_sample_texts(sample_dir)
    matches = queries.license_notices(spark, sample_dir).collect()
    expected = {
        (n, name)
        for n, text in texts
        for name, notice in notices.items()
        if notice in text
    }
    assert expected and {row[:2] for row in matches} >= expected
    assert all(
        dict(texts)[row.doc_id].startswith(row.excerpt, row.start) for row in matches
    )
