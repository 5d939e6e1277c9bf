import random
import re

import pytest
from pyspark.sql import functions as F

from lapsecast.llm.jobs import run_license_scan
from lapsecast.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from lapsecast.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    windows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def find_best_matching_windows(
    words: list[str], template_sets: list[tuple], threshold: float
) -> list[tuple]:
    """Return each template's best sliding-window matches, dropping any whose midpoint lies in a better match."""
    bigrams, peaks = windows(words, 2), []
    distinct_bigrams = set(bigrams)
    for name, length, template in template_sets:
        if template & distinct_bigrams:
            window_sets = (
                set(bigrams[start : start + length - 1])
                for start in range(len(bigrams))
            )
            scores = [
                2 * len(window & template) / (len(window) + len(template))
                for window in window_sets
            ]
            peaks += [
                ((-score, name), start, min(start + length, len(words)) - 1)
                for start, score in enumerate(scores)
                if score >= threshold
                and score
                == max(scores[max(start - length // 2, 0) : start + length // 2 + 1])
            ]
    return [
        match
        for match, start, end in peaks
        if not any(
            other < match and other_start <= (start + end) // 2 <= other_end
            for other, other_start, other_end in peaks
        )
    ]


def brute_force_license_scan(rows, templates, threshold) -> list[tuple]:
    """Score each template against every line, paragraph, full text and same-length window by Dice similarity."""
    template_sets = [
        (name, len(tokenize_words(text)), set(windows(tokenize_words(text), 2)))
        for name, text in templates
    ]
    known_bigrams = set().union(*(template for _, _, template in template_sets))
    results = []
    for doc_id, text in rows:
        segments, words = (
            [*text.split("\n"), *text.split("\n\n"), text] if text else []
        ), tokenize_words(text or "")
        segment_matches = [
            min(
                (-2 * len(bigrams & template) / (len(bigrams) + len(template)), name)
                for name, _, template in template_sets
            )
            for bigrams in (
                set(windows(tokenize_words(segment), 2)) for segment in segments
            )
            if bigrams & known_bigrams
        ]
        matches = sorted(
            match
            for match in segment_matches
            + find_best_matching_windows(words, template_sets, threshold)
            if -match[0] >= threshold
        )
        best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        results.append((doc_id, *best_match, sorted({name for _, name in matches})))
    return results


def test_distinguishes_licenses_in_notices_and_full_texts(spark):
    # The copyright holders are fictional.
    cases = [
        (
            f"{generate_text(1, 500)}\n// RELEASED under the MIT licence\n{generate_text(2, 500)}",
            ["MIT"],
        ),
        (
            "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
        ),
        (
            "Copyright (c) 2020-2024 Example Widgets, Inc. All rights reserved.",
            [ALL_RIGHTS_RESERVED],
        ),
        (
            f"{generate_text(3, 900)}\n\n{LICENSE_TEXTS['BSD-3-Clause']}\n\n{generate_text(4, 900)}",
            ["BSD-3-Clause"],
        ),
        (
            "© 2021 Example\n\n"
            + LICENSE_TEXTS["BSD-2-Clause"].replace("\n", "\n\n # "),
            ["BSD-2-Clause"],
        ),
        (apply_random_edits(LICENSE_TEXTS["Apache-2.0"], 0, 5), ["Apache-2.0"]),
        (
            "They were released under the bridge, near MIT. License plates were noted.",
            [],
        ),
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == [licenses for _, licenses in cases]


def test_detects_license_regardless_of_line_and_paragraph_breaks(spark):
    def embed_as_paragraphs(license_text: str) -> str:
        return (
            f"{generate_text(5, 700)}\n"
            + license_text.replace("\n", "\n *\n * ")
            + f"\n{generate_text(6, 700)}"
        )

    def embed_inline(license_text: str) -> str:
        return " ".join(
            f"{generate_text(7, 700)} {license_text} {generate_text(8, 700)}".split()
        )

    cases = [
        (embed(text), [name])
        for name, text in LICENSE_TEXTS.items()
        for embed in (embed_as_paragraphs, embed_inline)
    ]
    cases.append(
        (
            embed_inline(
                "Licensed under the MIT License. Licensed under the ISC License."
            ),
            ["ISC", "MIT"],
        )
    )
    cases.append(
        (
            embed_inline(
                "Taxis are licensed under the city charter, and all rights are theirs."
            ),
            [],
        )
    )
    cases.append(("Released under the MIT License. " * 50_000, ["MIT"]))
    actual = (
        scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == [licenses for _, licenses in cases]


def test_detects_license_with_modified_words(spark):
    lgpl_variant = (
        LICENSE_TEXTS["LGPL-2.1"].replace("program", "library").replace("\n", "\n\n")
    )
    cases = [
        (lgpl_variant, ["LGPL-2.1"]),
        ("available under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ]
    cases.append(
        (f"{LICENSE_TEXTS['MIT']} pictures under CC BY-NC 4.0", ["CC-BY-NC-4.0", "MIT"])
    )
    # Synthetic edits to the license texts: drop the first word and replace another at random.
    for seed, name in enumerate(sorted(LICENSE_TEXTS.keys() - {ALL_RIGHTS_RESERVED})):
        cases.append(
            (apply_random_edits(LICENSE_TEXTS[name].split(" ", 1)[1], seed, 1), [name])
        )
    rows = [
        (doc_id, f"{generate_text(12, 700)} and {text} and {generate_text(13, 700)}")
        for doc_id, (text, _) in enumerate(cases)
    ]
    actual = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.licenses for row in actual] == [licenses for _, licenses in cases]
    assert_same_rows(actual, brute_force_license_scan(rows, TEMPLATES, 0.8))


def test_detects_license_on_same_line_as_copyright_notice(spark):
    # The copyright holders are fictional.
    holders = {
        "ISC": "Example Widgets",
        "BSD-2-Clause": generate_text(14, 300),
        "BSD-3-Clause": "Example",
    }
    texts = [
        " ".join(f"Copyright (c) 2020 {holder}. {LICENSE_TEXTS[name]}".split())
        for name, holder in holders.items()
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df.collect(),
        [(doc_id, name, 1.0, [name]) for doc_id, name in enumerate(holders)],
    )


def test_handles_long_template_and_empty_template_list(spark):
    license_text = generate_text(9, 8000)
    docs_df = documents(
        spark,
        [(1, f"{generate_text(10, 9000)} {license_text} {generate_text(11, 9000)}")],
    )
    assert tuple(scan_licenses(docs_df, [("Long", license_text)]).first()) == (
        1,
        "Long",
        1.0,
        ["Long"],
    )
    assert tuple(scan_licenses(docs_df, []).first()) == (1, None, None, [])


@pytest.mark.parametrize("percent", [50, 80])
def test_size_filter_preserves_all_matches(spark, percent):
    rng = random.Random(percent)
    templates = [
        (f"L{i % 9}", " ".join(rng.choices("abcd", k=2 + i))) for i in range(14)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abcde\n", k=doc_id % 25)))
        for doc_id in range(200)
    ]
    rows = [(doc_id, re.sub(r"(\n *)+", "\n", text)) for doc_id, text in rows]
    result_df = scan_licenses(documents(spark, rows), templates, percent)
    assert_same_rows(
        result_df.collect(), brute_force_license_scan(rows, templates, percent / 100)
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = (
        edge_case_rows()
        + [(7, "All rights reserved.")] * 2
        + [(None, "Released under the ISC License")]
    )
    docs_df = documents(spark, rows).withColumns(
        {"license": F.lit("old"), "row": F.lit(1)}
    )
    assert_same_rows(
        scan_licenses(docs_df).collect(), brute_force_license_scan(rows, TEMPLATES, 0.8)
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_rows, capsys
):
    result_df = run_license_scan(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert_same_rows(
        result_df.collect(), brute_force_license_scan(sample_rows, TEMPLATES, 0.8)
    )
