"""Test decontamination against a full alignment, using deliberately corrupted synthetic passages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import decontamination
from hirelens.llm.decontamination import MatchRule, PassageIndex
from hirelens.llm.tables import BENCHMARK
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import assert_rows_equal, create_df


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    text_chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    delete_lengths, insert_lengths = rng.choice(
        [((0, 1), (0, 1)), ((1,), (0,)), ((0,), (1,))]
    )
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + "z" * rng.choice(insert_lengths)
            + text[pos + rng.choice(delete_lengths) :]
        )
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 20, 0.2, 4, 8)])
@pytest.mark.parametrize("at_once", [1 << 17, 300])
def test_passage_index_has_no_false_negatives_or_positives(monkeypatch, rule, at_once):
    for limit_name in ("_TEXT_AT_ONCE", "_HITS_AT_ONCE", "_BANDS_AT_ONCE"):
        monkeypatch.setattr(decontamination, limit_name, at_once)
    rng = random.Random(4)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abé", k=length))

    passages = [
        *map(random_string, (rule.length, rule.length, 39, rule.min_length)),
        "ab" * 20,
    ]
    texts = [
        random_string(rng.choice([0, 90]))
        + apply_random_edits(rng, passage, num_edits)
        + random_string(num_edits % 2 * 70)
        for passage in passages
        for num_edits in range(min(13, len(passage)))
    ]
    # A passage split across two adjacent texts must not match either one.
    texts += [passages[0][: rule.length // 2], passages[0][rule.length // 2 :], ""]
    index = PassageIndex(list(enumerate(passages)), rule)
    matches_per_text = index.matches(pa.array(texts).cast(pa.binary())).to_pylist()
    for text, matches in zip(texts, matches_per_text):
        distances = {
            item_id: substring_edit_distance(passage, text)
            for item_id, passage in enumerate(passages)
        }
        max_edits = [
            min(int(len(p) * rule.error_rate), len(p) // rule.q - 1) for p in passages
        ]
        expected = {
            item_id: distance
            for item_id, distance in distances.items()
            if distance <= max_edits[item_id]
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected
        for match in matches:
            span = text[match["start"] : match["end"]]
            assert (
                substring_edit_distance(passages[match["item_id"]], span)
                == match["edits"]
            )
    assert 20 < sum(map(bool, matches_per_text)) < len(texts)


@pytest.mark.parametrize("part_size", [1000, 7])
def test_detects_and_drops_only_contaminated_documents(spark, plans, part_size):
    rng = random.Random(6)
    long_item = random_text(rng, 70)
    short_item = random_text(rng, 9)
    prefix = random_text(rng, 50) + " é "
    items = [
        (1, long_item),
        (1, long_item),
        (None, short_item),
        (2, "Yes."),
        (3, None),
        (4, ""),
    ]
    contaminated_rows = [
        (1, f"{prefix}{short_item} and so on"),
        (2, long_item.upper().replace(" ", ",\n  ")),
        (3, apply_random_edits(rng, long_item, 15)),
        (4, random_text(rng, 60_000) + long_item[100:260]),
    ]
    clean_rows = [
        (5, "Yes."),
        (6, long_item[:60] + random_text(rng, 80)),
        *edge_case_documents(100),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = create_df(spark, items, BENCHMARK.schema)

    report = decontamination.detect_contamination(
        docs_df, benchmark_df, part_size=part_size
    ).collect()
    assert len(report) == len(contaminated_rows + clean_rows)
    matches = {row["doc_id"]: row["matches"] for row in report if row["contaminated"]}
    assert sorted(matches) == [1, 2, 3, 4]
    assert matches[1] == [(None, len(prefix), len(prefix + short_item), 0)]

    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, part_size=part_size
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = documents(spark, [(1, "some text " * 9)])
    benchmark_df = create_df(spark, [], BENCHMARK.schema)
    assert_rows_equal(
        decontamination.detect_contamination(docs_df, benchmark_df), [(1, False, [])]
    )
