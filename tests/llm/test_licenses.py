"""Tests for the indexed license scan against brute-force template matching."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from frostline.llm.license_templates import NOTICES
from frostline.llm.licenses import build_license_index, license_mentions, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    align_results_to_input,
    documents,
    replace_random_words,
)


def assert_matches_brute_force(spark, rows, **options):
    docs_df = documents(spark, rows).withColumns(
        {"matches": lit(0), "n_words": lit("replaced")}
    )
    index = build_license_index(docs_df, **options)
    for row in align_results_to_input(scan_licenses(docs_df, index), rows):
        lowered = (row.text or "").encode().lower().decode()
        words, expected = (
            dict(enumerate(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))),
            [],
        )
        for label, is_base, template, keyword_offsets in index.templates:
            for start in (
                n - keyword_offsets[0]
                for n, word in words.items()
                if word == template[keyword_offsets[0]]
            ):
                matched = {
                    n for n, word in enumerate(template) if words.get(start + n) == word
                }
                if (
                    matched >= set(keyword_offsets)
                    and len(matched) / len(template) >= 0.6
                ):
                    expected.append(
                        (start, label, is_base, len(matched) / len(template))
                    )
        assert (row.n_words, list(map(tuple, row.matches))) == (
            len(words),
            sorted(expected),
        )


def test_handles_edge_case_rows_and_corrupted_notices(spark):
    # Synthetic documents: the built-in notices with words replaced or removed.
    notices = [
        replace_random_words(text, n, n % 3) for _, text in NOTICES for n in range(4)
    ]
    notices += [text.partition(" ")[2] for _, text in NOTICES] + [
        "cc cc by by cc by " * 300
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *enumerate(notices), *[(7, "MIT license CC BY")] * 2]
    )


@pytest.mark.parametrize("rare_words", [1, 3])
def test_handles_self_overlapping_custom_templates(spark, rare_words):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abÉé", k=rng.randrange(40)))) for n in range(100)]
    notices = [("one", "a [b a] b [é]"), ("two", "[É É] a")]
    options = {
        "notices": notices,
        "base_phrases": {"base": "a a"},
        "rare_words": rare_words,
    }
    assert_matches_brute_force(spark, rows, **options)


def test_indexes_templates_by_rarest_keywords(spark):
    docs_df = documents(
        spark, [(1, "all all all"), (2, "all rights"), (3, "rights, reserved")]
    )
    index = build_license_index(
        docs_df, [("x", "Now [all rights reserved]")], {}, rare_words=1
    )
    assert index.rare_offsets == [[3]]


def test_reports_labels_and_positions_without_python_udfs(spark, corpus_with):
    texts = [
        "Licensed under CC BY-NC 4.0.\nAll Rights Reserved.",
        "It is under the GNU General Public License, version 3.",
        "Now under the MIT License",
        "Kaffee mit License, all rights are reserved",
        None,
    ]
    mentions_df = license_mentions(spark, corpus_with(documents=list(enumerate(texts))))
    assert collect_sorted_rows(mentions_df) == [
        (0, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (1, 10, 1, 5, 5, "gpl", "gpl,gpl-3.0", 1.0),
        (2, 5, 0, None, None, "", "mit", 0.8),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]
    plan = mentions_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)
