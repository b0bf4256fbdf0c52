"""Test line deduplication against a brute-force reference implementation."""

import random
import re
from fractions import Fraction

import pytest

from hirelens.llm import line_dedup
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text
from tests.support import assert_rows_equal


def brute_force_dedup(texts: list[str], threshold: Fraction) -> list[tuple]:
    seen_word_sets, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            words = frozenset(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            is_similar = (
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            )
            if not words or not any(is_similar):
                kept_lines.append(line)
            seen_word_sets.add(words)
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts with near-duplicate lines of varying length, so many lie near any threshold."""
    rng = random.Random(seed)
    lines = [
        random_text(rng, length).split()
        for length in (1, 2, 4, 5, 9, 10, 20, 50, 70, 140, 400)
    ]
    for _ in range(700):
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, 1 + len(words) // 4)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = random_text(
                rng, rng.randint(0, 1)
            ).split()
        lines.append(words)
    rng.shuffle(lines)
    line_texts = [rng.choice([" ", "  ", "\t"]).join(words) for words in lines]
    return [
        "\n".join(line_texts[start : start + 5])
        for start in range(0, len(line_texts), 5)
    ]


@pytest.mark.parametrize(
    ("threshold", "counters", "most_screened"),
    [("0.8", 4096, 1 << 16), ("0.7", 64, 700)],
)
def test_removals_match_brute_force(
    spark, monkeypatch, without_python, threshold, counters, most_screened
):
    monkeypatch.setattr(line_dedup, "_MOST_SCREENED", most_screened)
    texts = generate_near_duplicate_texts(counters)
    expected = brute_force_dedup(texts, Fraction(threshold))
    assert 200 < sum(row[3] for row in expected) < 650
    result_df = line_dedup.compute_line_removals(
        documents(spark, enumerate(texts)), float(threshold), counters
    )
    assert_rows_equal(result_df, expected)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, plans):
    long_text = "\n".join(f"line{i}" for i in range(20_000))
    cases = [
        (None, "a b c d", "a b c d"),
        (1, "D C B A e\n\n \nx y z\r\nz y x x\n", "\n \nx y z\r\n"),
        (2, "a b c d e f", ""),
        (3, "a b c", "a b c"),
        (3, "other text", "other text"),
        (4, None, None),
        (5, "", ""),
        *[(6, "twice\ntwice", "twice")] * 2,
        (7, f"{long_text}\n{long_text}", long_text),
    ]
    docs_df = documents(
        spark, [(doc_id, text, None, "web", -1) for doc_id, text, _ in cases]
    )
    result_df = line_dedup.remove_repeated_lines(docs_df, counters=1024)
    assert result_df.dtypes == docs_df.dtypes
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    expected = [
        (doc_id, text, None, "web", None if text is None else len(text), *extra_values)
        for doc_id, _, text in cases
    ]
    assert_rows_equal(result_df, expected)
    assert not [plan for plan in plans if "AS levels" in plan]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.compute_line_removals(documents(spark, []), 80)
