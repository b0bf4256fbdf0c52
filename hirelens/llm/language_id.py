"""Language identification using unigram models over a public subword vocabulary.

Each language has its own probability for every piece (subword). A text's likelihood is the sum over
all its segmentations, which the forward algorithm computes without enumerating them (Kudo, 2018).
Pieces never cross word boundaries, so each distinct word is scored once, and the probabilities are
learned by expectation-maximisation over a table of word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import nested_literal
from hirelens.llm.batches import (
    flatten_binary_array,
    apply_text_udf,
    cache_per_worker,
    positions_within_runs,
    split_words,
    count_words,
)
from hirelens.storage.scratch import release, materialise_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Longer words are split into chunks of this many bytes to bound the lattice depth.
MAX_WORD_LENGTH = 128
_CELLS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class LanguageModels:
    """Fitted log-probabilities, of shape (pieces, languages), and the log-prior of each language."""

    pieces: list[bytes]
    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def read_pieces(model_path: str) -> list[bytes]:
    """Return a SentencePiece model's pieces, with word markers as spaces, plus all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    piece_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in piece_ids
    }
    return sorted(pieces.union(bytes([byte]) for byte in range(256)))


def fit_language_id_models(
    docs: DataFrame,
    pieces: list[bytes],
    num_iterations: int = 3,
    smoothing: float = 1e-3,
) -> LanguageModels:
    """Fit one model per ``lang`` on its ``text``, skipping rows where either column is null.

    ``pieces`` must include every single byte. Each model is interpolated with a uniform distribution
    of weight ``smoothing``, so that an unseen piece doesn't rule out a language.
    """
    labelled_df = docs.dropna(subset=["lang", "text"])
    lang_counts = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be told apart")
    languages = [row["lang"] for row in lang_counts]
    doc_counts = np.array([row["count"] for row in lang_counts])
    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if not languages:
        return LanguageModels(pieces, languages, log_probabilities, doc_counts)

    lang_idx = (
        F.array_position(nested_literal(languages, "array<string>"), F.col("lang")) - 1
    )
    words = materialise_as_parquet(
        count_words(labelled_df, lang_idx).filter(F.length("word") > 0)
    )
    for _ in range(num_iterations):
        piece_counts = (
            _expected_piece_counts(words, pieces, log_probabilities)
            + np.finfo(float).eps
        )
        probabilities = piece_counts / piece_counts.sum(axis=0)
        log_probabilities = np.log(
            probabilities * (1 - smoothing) + smoothing / len(pieces)
        )
    release(words)
    return LanguageModels(
        pieces, languages, log_probabilities, np.log(doc_counts / doc_counts.sum())
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its probability (``score``).

    Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all texts
    if no languages were fitted. Ties go to the first language in code-point order.
    """
    get_matcher = cache_per_worker(
        docs.sparkSession, PieceMatcher, models.pieces, models.log_probabilities
    )
    log_priors = models.log_priors

    def predict_language(texts: pa.Array) -> pa.Array:
        log_joint = get_matcher().log_likelihoods(texts) + log_priors
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        columns = [log_joint.argmax(axis=1).astype(np.int32), 1 / odds.sum(axis=1)]
        return pa.StructArray.from_arrays(columns, ["number", "score"])

    result = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if models.languages:
        prediction = apply_text_udf(
            predict_language, "struct<number: int, score: double>"
        )
        language = F.get(
            nested_literal(models.languages, "array<string>"), prediction["number"]
        )
        labelled_prediction = F.struct(
            language.alias("lang_pred"), prediction["score"].alias("score")
        )
        result = F.when(F.col("text").rlike(r"\p{L}"), labelled_prediction).otherwise(
            result
        )
    return docs.select("doc_id", result.alias("answer")).select("doc_id", "answer.*")


def _expected_piece_counts(
    words: DataFrame, pieces: list[bytes], log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (the E-step)."""
    get_matcher = cache_per_worker(
        words.sparkSession, PieceMatcher, pieces, log_probabilities
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang_idx in batch["group"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["group"], lang_idx))
                counts = get_matcher().expected_uses(
                    lang_batch["word"], lang_batch["count"].to_numpy(), lang_idx
                )
                counts_by_lang[lang_idx] = counts_by_lang.get(lang_idx, 0) + counts
        for lang_idx, counts in counts_by_lang.items():
            nonzero_ids = np.flatnonzero(counts)
            columns = [
                nonzero_ids,
                np.full_like(nonzero_ids, lang_idx),
                counts[nonzero_ids],
            ]
            yield pa.record_batch(columns, ["piece", "language", "uses"])

    sorted_df = words.sortWithinPartitions("group")
    partial_counts_df = sorted_df.mapInArrow(
        count_partition, "piece bigint, language bigint, uses double"
    )
    piece_ids, lang_indices, sums = (
        partial_counts_df.groupBy("piece", "language").sum("uses").toArrow().columns
    )
    piece_counts = np.zeros_like(log_probabilities)
    piece_counts[piece_ids.to_numpy(), lang_indices.to_numpy()] = sums.to_numpy()
    return piece_counts


class Lattice(NamedTuple):
    """Segmentation lattice for a batch of words. Node 0 starts every word; node n follows byte n.

    Each entry in ``steps`` holds edges as arrays of start nodes, end nodes and piece ids. A step has
    at most one edge per word, and all edges into a node come before the edges out of it.
    """

    nodes: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    last_nodes: np.ndarray

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the forward log-probability of each node per language, summed over all paths to it."""
        log_alpha = np.full((self.nodes, *log_probabilities.shape[1:]), -np.inf)
        log_alpha[0] = 0
        for starts, ends, piece_ids in self.steps:
            path_scores = log_alpha.take(starts, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            current = log_alpha.take(ends, axis=0)
            log_alpha[ends] = (
                path_scores
                if np.isinf(current.flat[0])
                else _logaddexp(current, path_scores)
            )
        return log_alpha


class PieceMatcher:
    """Matches pieces in words using a trie of reversed pieces, and scores the segmentations."""

    def __init__(self, pieces: list[bytes], log_probabilities: np.ndarray) -> None:
        self._log_probabilities = log_probabilities
        # Words are lowercased, so only lowercase pieces can match. Node 0 is the trie's dead state.
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece == piece.lower()
        }
        suffixes = {piece[i:] for piece in piece_to_id for i in range(len(piece))}
        node_ids = {
            suffix: node_id
            for node_id, suffix in enumerate([b"", *sorted(suffixes, key=len)], 1)
        }
        self._longer = np.zeros((len(node_ids) + 1) * 256, np.int32)
        edges = [node_ids[suffix[1:]] * 256 + suffix[0] for suffix in suffixes]
        self._longer[edges] = [node_ids[suffix] for suffix in suffixes]
        self._piece = np.full(len(node_ids) + 1, -1, np.int32)
        self._piece[list(map(node_ids.get, piece_to_id))] = list(piece_to_id.values())

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihoods as an array of shape (texts, languages)."""
        words = split_words(texts)
        word_scores = np.zeros((len(words.distinct), self._log_probabilities.shape[1]))
        for lattice, word_indices in self._lattices(words.distinct):
            log_alpha = lattice.forward(self._log_probabilities)
            np.add.at(word_scores, word_indices, log_alpha[lattice.last_nodes])
        text_scores = [
            np.bincount(words.owner, column[words.which], len(texts))
            for column in word_scores.T
        ]
        return np.column_stack(text_scores)

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, lang_idx: int
    ) -> np.ndarray:
        """Return expected piece counts, splitting each word's count over its segmentations by probability."""
        log_probabilities = self._log_probabilities[:, lang_idx].astype(float)
        piece_counts = np.zeros_like(log_probabilities)
        for lattice, word_indices in self._lattices(words.cast(pa.binary())):
            log_alpha = lattice.forward(log_probabilities)
            node_counts = np.zeros(lattice.nodes)
            node_counts[lattice.last_nodes] = counts[word_indices]
            for starts, ends, piece_ids in reversed(lattice.steps):
                path_scores = log_alpha[starts] + log_probabilities[piece_ids]
                edge_counts = node_counts[ends] * np.exp(path_scores - log_alpha[ends])
                node_counts[starts] += edge_counts
                np.add.at(piece_counts, piece_ids, edge_counts)
        return piece_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[Lattice, np.ndarray]]:
        """Yield size-bounded lattices over the space-prefixed words, along with the word indices."""
        data, lengths = flatten_binary_array(
            pc.binary_join_element_wise(b"", words, b" ")
        )
        num_chunks = -(-lengths // MAX_WORD_LENGTH)
        word_indices = np.repeat(np.arange(len(words)), num_chunks)
        lengths = np.minimum(
            lengths[word_indices] - positions_within_runs(num_chunks) * MAX_WORD_LENGTH,
            MAX_WORD_LENGTH,
        )
        ends = np.cumsum(lengths)
        block_ids = ends // (_CELLS_AT_ONCE // max(4, self._log_probabilities.shape[1]))
        for first, count in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)[1:]
        ):
            block = slice(first, first + count)
            block_data = data[ends[first] - lengths[first] : ends[block][-1]]
            yield self._lattice(block_data, lengths[block]), word_indices[block]

    def _lattice(self, data: np.ndarray, lengths: np.ndarray) -> Lattice:
        last_nodes, steps = np.cumsum(lengths), []
        word_starts = last_nodes - lengths
        for depth in range(1, lengths.max() + 1):
            word_starts = word_starts[lengths >= depth]
            lengths = lengths[lengths >= depth]
            ends, trie_nodes = word_starts + depth, 1
            for length in range(1, depth + 1):
                trie_nodes = self._longer.take(
                    trie_nodes * np.int32(256) + data.take(ends - length)
                )
                active = np.flatnonzero(trie_nodes)
                if not len(active):
                    break
                ends = ends.take(active)
                trie_nodes = trie_nodes.take(active)
                piece_ids = self._piece.take(trie_nodes)
                if len(matched := np.flatnonzero(piece_ids >= 0)):
                    end_nodes = ends.take(matched)
                    steps.append(
                        (
                            (end_nodes - length) * (length < depth),
                            end_nodes,
                            piece_ids.take(matched),
                        )
                    )
        return Lattice(len(data) + 1, steps, last_nodes)


def _logaddexp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using functions that have SIMD implementations."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))
