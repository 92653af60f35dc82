"""Tests for license scanning. The copyright holders and modified notices are synthetic."""

import random
import textwrap
from collections import Counter
from itertools import combinations_with_replacement, pairwise

from stayrisk.llm.license_templates import TEMPLATES
from stayrisk.llm.licenses import TemplateIndex, scan_licenses, tokenize_sentences
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_random_text


def match_licenses_brute_force(
    text: str, templates: list[tuple[str, str]], min_dice: float
) -> list[dict]:
    sentences = tokenize_sentences(text)
    candidates = []
    matched_indices = set()
    matches = []
    for name, template in templates:
        for first, last in combinations_with_replacement(range(len(sentences)), 2):
            span_bigrams = Counter(
                pairwise(
                    word for _, words in sentences[first : last + 1] for word in words
                )
            )
            template_bigrams = Counter(pairwise(template.split()))
            overlap = (span_bigrams & template_bigrams).total()
            total = span_bigrams.total() + template_bigrams.total()
            if 2 * overlap / total >= min_dice:
                candidates.append(
                    (total - 3 * overlap, name, first, last, 2 * overlap / total)
                )
    for _, name, first, last, dice in sorted(candidates):
        if not matched_indices & set(range(first, last + 1)):
            matched_indices |= set(range(first, last + 1))
            matches.append(
                {
                    "license": name,
                    "dice": dice,
                    "first_line": sentences[first][0],
                    "last_line": sentences[last][0],
                }
            )
    return matches


def test_size_pruning_matches_brute_force():
    rng = random.Random(1)
    vocabulary = ["aa", "bb", "cc", "dd"]
    n_matches = 0
    templates = [
        (f"t{size}", " ".join(rng.choices(vocabulary, k=size)))
        for size in (2, 3, 5, 8, 13, 30)
    ]
    for min_dice in (0.5, 0.8, 1.0) * 30:
        text = "\n".join(
            " ".join(rng.choices(vocabulary, k=rng.randint(0, 6)))
            for _ in range(rng.randint(1, 9))
        )
        matches = TemplateIndex(templates, min_dice).scan(text)
        assert matches == match_licenses_brute_force(text, templates, min_dice)
        n_matches += len(matches)
    assert n_matches > 30


def test_distinguishes_similar_license_templates():
    index = TemplateIndex(TEMPLATES, 0.8)
    for name, template in TEMPLATES:
        assert [
            (match["license"], match["dice"]) for match in index.scan(template)
        ] == [(name, 1.0)]


def test_scans_notices_wrapped_text_and_edge_case_rows(spark):
    bsd_text = next(text for name, text in TEMPLATES if name == "BSD-3-Clause").replace(
        "the copyright holder", "Acme Ltd"
    )
    license_header = textwrap.indent(
        "Copyright (c) 1999 Acme Ltd\n" + textwrap.fill(bsd_text, 50), " * "
    )
    cases = {
        f"{license_header}\nint main() {{}}": ["BSD-3-Clause"],
        f"{make_random_text(1, 50_000)}\nRELEASED under the MIT Licence!": ["MIT"],
        f"{make_random_text(2, 30)}. Licensed under CC BY-NC 4.0. {make_random_text(3, 30)}": [
            "CC-BY-NC-4.0"
        ],
        "© 2001 Acme. All rights reserved.\nThis work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0-only",
            "LicenseRef-All-Rights-Reserved",
        ],
        "The MIT campus has a license to serve food under the dome.": [],
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    scanned_rows = scan_licenses(
        make_documents_df(spark, [(*row, "old") for row in rows], licenses="string")
    ).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert [match.license for match in row.licenses] == cases.get(
            row.text, []
        ) and row.words == "spare"
    assert next(row for row in scanned_rows if row.doc_id == 1).licenses == [
        ("MIT", 1.0, 2, 2)
    ]


def test_handles_empty_input_and_blank_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert (
        scan_licenses(
            make_documents_df(spark, [(1, "All rights reserved")]), [("blank", "")]
        )
        .first()
        .licenses
        == []
    )
