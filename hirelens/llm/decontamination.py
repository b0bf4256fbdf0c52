"""Detect benchmark contamination in documents using approximate substring matching.

By the q-gram lemma, a passage of n characters that occurs with at most e edits shares at least
n + 1 - q(e + 1) q-grams with the matching span, all on e + 1 adjacent diagonals. Shared q-grams are
counted in overlapping diagonal bands (Rasmussen et al., 2006), and only bands that reach this
threshold are aligned. The filter has no false negatives, and alignment removes its false positives.

The benchmark is broadcast in parts of bounded size, so document text is never shuffled.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import (
    apply_text_udf,
    cache_per_worker,
    positions_within_runs,
    text_bytes,
)
from hirelens.storage.scratch import release, materialise_as_parquet

_MATCH_FIELDS = ("item_id", "start", "end", "edits")
_SPACE, _GAP = ord(" "), 0
_TEXT_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 21
_BANDS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching benchmark text in a document.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
    An item is split into passages of ``length`` characters, starting every ``stride`` characters; a
    shorter item is a single passage. A passage matches with up to ``error_rate`` edits per
    character, capped so that at least one q-gram stays intact. Items shorter than ``min_length``
    are ignored because they would match by chance.
    """

    length: int = 80
    stride: int = 20
    error_rate: float = 0.08
    q: int = 10
    min_length: int = 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.min_length <= self.length
            or not 0 < self.stride <= self.length
        ):
            raise ValueError(
                "A rule needs q <= min_length <= length, and stride <= length"
            )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    part_size: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each row.

    Each match is the best alignment of one passage: its ``item_id``, the zero-based ``start`` and
    ``end`` character offsets in the document, and the number of ``edits``. Null and empty texts on
    either side never match. Duplicate items count once, while duplicate documents are each
    reported. The corpus is scanned once per ``part_size`` passages.
    """
    matches_df = _find_matches(
        docs.select("doc_id", "text"), benchmark, rule, part_size
    )
    return matches_df.select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    part_size: int = 20_000,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`detect_contamination` finds no match."""
    return (
        _find_matches(docs, benchmark, rule, part_size)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, part_size: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its benchmark ``matches``."""
    passages_df = materialise_as_parquet(_extract_passages(benchmark, rule))
    num_parts = max(1, math.ceil(passages_df.count() / part_size))
    fields_ddl = ", ".join(f"{name}: bigint" for name in _MATCH_FIELDS)

    def match_part(part: int) -> Column:
        part_df = passages_df.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_parts)) == part
        )
        passages = list(map(tuple, part_df.collect()))
        get_index = cache_per_worker(docs.sparkSession, PassageIndex, passages, rule)
        return apply_text_udf(
            lambda texts: get_index().matches(texts),
            f"array<struct<{fields_ddl}>>",
            1 << 20,
        )

    matches_df = docs.select(F.struct("*").alias("row"), match_part(0).alias("matches"))
    checkpoints = []
    for part in range(1, num_parts):
        # Materialise between passes so that a worker holds only one benchmark part at a time.
        checkpoints.append(materialise_as_parquet(matches_df))
        release(*checkpoints[:-1])
        matches = F.concat("matches", match_part(part)).alias("matches")
        matches_df = checkpoints[-1].select("*", "row.text").select("row", matches)
    release(passages_df)
    return matches_df


def _extract_passages(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Split the normalised benchmark items into distinct (``item_id``, ``passage``) rows."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normaliser = TextNormaliser()
        for batch in batches:
            row_indices, passages = [], []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                codes, _ = normaliser.squeeze(
                    normaliser.fold(text.decode(errors="replace"))
                )
                item = codes.tobytes().decode("utf-32-le").strip()
                if len(item) >= rule.min_length:
                    last_start = max(0, len(item) - rule.length)
                    starts = [*range(0, last_start, rule.stride), last_start]
                    passages += (item[start : start + rule.length] for start in starts)
                    row_indices += [row_idx] * len(starts)
            item_ids = batch["item_id"].take(pa.array(row_indices, pa.int64()))
            yield pa.record_batch(
                {"item_id": item_ids, "passage": pa.array(passages, pa.string())}
            )

    items_df = benchmark.select(F.col("item_id").cast("long"), text_bytes())
    return items_df.mapInArrow(
        split_into_passages, "item_id bigint, passage string"
    ).distinct()


class TextNormaliser:
    """Converts text to lowercase code points, mapping all but letters, marks and digits to spaces."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, "<u4")

    def fold(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        folded = self._folded.take(codes)
        if folded.all():
            return folded
        for char in map(chr, np.unique(codes[folded == 0]).tolist()):
            is_word_char = unicodedata.category(char)[0] in "LMN"
            self._folded[ord(char)] = ord(char.lower()[0]) if is_word_char else _SPACE
        return self._folded.take(codes)

    @staticmethod
    def squeeze(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Collapse runs of spaces, returning the remaining code points and their original positions."""
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        positions = np.flatnonzero(keep_mask)
        return codes.take(positions), positions


class PassageIndex:
    """Inverted index of passage q-grams, bucketed by the leading bits of their hashes.

    Hash collisions can only increase the hit counts, so they never cause a missed match.
    """

    def __init__(self, passages: list[tuple[int | None, str]], rule: MatchRule) -> None:
        self._q, self._folding = rule.q, TextNormaliser()
        self._item_ids = [item_id for item_id, _ in passages]
        texts = [text for _, text in passages]
        self._codes = (
            np.array(texts, f"<U{rule.length}").view("<u4").reshape(-1, rule.length)
        )
        self._lengths = np.array(list(map(len, texts)), np.int64)
        allowed_edits = (self._lengths * rule.error_rate + 1e-9).astype(np.int64)
        self._budgets = np.minimum(allowed_edits, self._lengths // rule.q - 1)
        self._bounds = self._lengths + 1 - rule.q * (self._budgets + 1)
        # A band spans two adjacent strips of diagonals, so every match falls entirely within a band.
        self._strip = int(self._budgets.max(initial=0)) + 1
        self._reach = rule.length + 2 * self._strip

        qgram_counts = self._lengths - rule.q + 1
        self._slot_bits = min(24, int(qgram_counts.sum()).bit_length() + 6)
        passage_ids = np.repeat(np.arange(len(texts)), qgram_counts)
        offsets = positions_within_runs(qgram_counts)
        slots = self._slots(self._codes.ravel())[passage_ids * rule.length + offsets]
        order = np.argsort(slots)
        self._passage = passage_ids[order]
        self._offset = offsets[order]
        self._first = np.zeros((1 << self._slot_bits) + 1, np.int32)
        np.add.at(self._first, slots + 1, 1)
        self._used = self._first[1:] > 0
        np.cumsum(self._first, out=self._first)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match of every passage found in it."""
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        # Concatenate the texts with gaps wider than any edit budget, so no match spans two texts.
        gap = " " * self._strip
        folded = self._folding.fold(gap.join(["", *decoded, ""]))
        text_starts = np.cumsum([len(gap), *(len(text) + len(gap) for text in decoded)])
        folded[text_starts[:, None] - 1 - np.arange(len(gap))] = _GAP
        codes, positions = TextNormaliser.squeeze(folded)

        best_matches: list[dict[int, tuple[int, int, int]]] = [{} for _ in decoded]
        for passage_ids, diagonals in self._promising_bands(codes):
            for passage_id, edits, start, end in self._align(
                codes, passage_ids, diagonals
            ).tolist():
                text_idx = (
                    np.searchsorted(text_starts, positions[(start + end) // 2], "right")
                    - 1
                )
                span = positions[[start, end - 1]] + [0, 1] - text_starts[text_idx]
                match = (edits, *span.clip(0, len(decoded[text_idx])).tolist())
                best_matches[text_idx][passage_id] = min(
                    match, best_matches[text_idx].get(passage_id, match)
                )
        results = [
            [
                (self._item_ids[passage_id], *span, edits)
                for passage_id, (edits, *span) in text_matches.items()
            ]
            for text_matches in best_matches
        ]
        return pa.array(
            results, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        num_qgrams = max(0, len(codes) - self._q + 1)
        hashes = np.zeros(num_qgrams, np.uint32)
        for shift in range(self._q):
            hashes += codes[shift : shift + num_qgrams]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self._slot_bits)

    def _promising_bands(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (passage id, first diagonal) for bands that reach the q-gram threshold."""
        chunks = [
            (start, _TEXT_AT_ONCE) for start in range(0, len(codes), _TEXT_AT_ONCE)
        ]
        pending = np.empty((2, 0), np.int64)
        while chunks:
            start, length = chunks.pop()
            slots = self._slots(codes[start : start + length + self._reach])
            hit_positions = np.flatnonzero(self._used.take(slots))
            slot_starts = self._first.take(slots[hit_positions])
            hit_counts = self._first.take(slots[hit_positions] + 1) - slot_starts
            if hit_counts.sum() > _HITS_AT_ONCE and length > self._reach:
                chunks += [
                    (start, length // 2),
                    (start + length // 2, length - length // 2),
                ]
                continue
            entries = np.repeat(slot_starts, hit_counts) + positions_within_runs(
                hit_counts
            )
            diagonals = (
                start
                + np.repeat(hit_positions, hit_counts)
                - self._offset.take(entries)
            )
            pending = np.hstack(
                [pending, self._full_bands(self._passage.take(entries), diagonals)]
            )
            while pending.shape[1] >= (_BANDS_AT_ONCE if chunks else 1):
                yield pending[:, :_BANDS_AT_ONCE]
                pending = pending[:, _BANDS_AT_ONCE:]

    def _full_bands(self, passage_ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        strips = (diagonals + self._reach) // self._strip
        keys, counts = np.unique(passage_ids << 32 | strips, return_counts=True)
        counts[:-1] += np.where(np.diff(keys) == 1, counts[1:], 0)
        candidates = keys[counts >= self._bounds.take(keys >> 32)]
        return np.stack(
            [candidates >> 32, (candidates & 0xFFFFFFFF) * self._strip - self._reach]
        )

    def _align(
        self, codes: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (passage id, edits, start, end) rows for the bands that contain a match.

        The banded edit distance is vectorised across bands, one passage character per step. A band
        is identified by its first strip with a hit, so the preceding strip is searched too.
        """
        lanes = np.arange(3 * self._strip, dtype=np.int32)[:, None]
        origins = diagonals - self._strip
        lengths = self._lengths[passage_ids]
        text = codes.take(
            origins + np.arange(lengths.max() + len(lanes))[:, None], mode="clip"
        )
        # Each cell packs its edit count times ``edit_cost``, plus its alignment's starting lane.
        edit_cost = np.int32(len(lanes))
        cells = np.repeat(lanes, len(passage_ids), axis=1)
        final_cells = cells.copy()
        insertion_costs = lanes * edit_cost
        for pos, passage_chars in enumerate(
            self._codes[passage_ids, : lengths.max()].T.copy()
        ):
            deletion_costs = cells[1:] + edit_cost
            cells = cells + (text[pos : pos + len(lanes)] != passage_chars) * edit_cost
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            cells = np.minimum.accumulate(cells - insertion_costs) + insertion_costs
            np.copyto(final_cells, cells, where=lengths == pos + 1)
        edits, start_lanes = np.divmod(final_cells.min(axis=0), edit_cost)
        starts = origins + start_lanes
        ends = origins + final_cells.argmin(axis=0) + lengths
        spans = np.clip([starts, ends], 0, len(codes))
        return np.column_stack([passage_ids, edits, *spans])[
            edits <= self._budgets[passage_ids]
        ]
