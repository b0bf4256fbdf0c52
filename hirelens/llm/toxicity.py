"""Toxicity scoring by comparing compressed lengths under toxic and non-toxic dictionaries.

Most of a toxic document is non-toxic prose, and zstandard lengths are whole bytes, so over long
windows the difference is lost in noise. Two choices strengthen the signal. The toxic dictionary is
trained only on the discriminative words of toxic documents. And each window is a single delimited
word, so a dictionary containing the whole word clearly outperforms one containing only substrings.

A window is flagged if its compressed length with the toxic dictionary is both small and smaller
than with the non-toxic one. A document's evidence is based on the maximum number of flagged windows
in any fixed-length span, so one toxic passage counts regardless of document length. Both thresholds
and the logistic curve from evidence to probability are calibrated by cross-validation, on documents
held out from dictionary training.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.batches import (
    TokenizedBatch,
    apply_text_udf,
    cache_per_worker,
    split_words,
    text_bytes,
)

# zstandard never starts a match in the last eight bytes of input, hence the long closing delimiter.
_OPENING = bytes(range(1, 5))
_CLOSING = bytes(range(14, 22))
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Threshold grid for calibration, in bytes. A window encoded as a single match takes about 16.
_LENGTHS, _SAVINGS = range(15, 21), (1, 2, 4)
_WORD_CACHE_SIZE = 1 << 19
_CLASSIFIER_SCHEMA = (
    "dictionaries array<binary>, most_length bigint, least_saving bigint, stretch bigint, "
    "intercept double, slope double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier.

    Each class is sampled up to ``sample_rows`` whole documents and ``sample_bytes`` in total,
    skipping documents larger than a quarter of that. Each dictionary is trained on at most
    ``sample_windows`` windows. ``stretch`` is the number of consecutive windows over which evidence
    is summed, and ``folds`` is the number of cross-validation folds used for calibration.
    """

    sample_rows: int = 3000
    sample_bytes: int = 4 << 20
    sample_windows: int = 40_000
    dictionary_bytes: int = 32 << 10
    stretch: int = 400
    folds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A fitted model: toxic and non-toxic dictionaries, byte thresholds and logistic coefficients."""

    dictionaries: Sequence[bytes]
    most_length: int
    least_saving: int
    stretch: int
    intercept: float
    slope: float


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Fit a classifier on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Rows with a null id, label or text are dropped, texts are deduplicated, and a document with
    several labels is toxic if any of them is. Without examples of both classes, the classifier
    predicts every document as non-toxic.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            {
                (row["text"], row["toxic"])
                for batch in batches
                for row in batch.to_pylist()
            }
        )
        texts = pa.array([text for text, _ in rows], pa.binary())
        classifier = _fit(
            texts, np.array([is_toxic for _, is_toxic in rows], bool), config
        )
        yield pa.RecordBatch.from_pylist([asdict(classifier)])

    # Fit the bounded sample in a single task, since executors have the most spare memory.
    model_rows = (
        _sample_training_data(docs, labels, config)
        .coalesce(1)
        .mapInArrow(fit_partition, _CLASSIFIER_SCHEMA)
        .collect()
    )
    return Classifier(*model_rows[0]) if model_rows else _fallback_classifier(0, config)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``doc_id``, the probability ``score`` and ``predicted`` (1 if score >= 0.5) per row.

    Null or empty text is scored like any other text with no evidence.
    """
    scored = _with_predictions(docs.select("doc_id", "text"), classifier)
    return scored.select(
        "row.doc_id", "score", F.col("toxic").cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_toxicity` predicts as non-toxic."""
    return _with_predictions(docs, classifier).filter(~F.col("toxic")).select("row.*")


def _with_predictions(docs: DataFrame, classifier: Classifier) -> DataFrame:
    get_scorer = cache_per_worker(docs.sparkSession, Scorer, classifier)
    score = apply_text_udf(
        lambda texts: pa.array(get_scorer().probabilities(texts)), "double"
    )
    scored = docs.select(F.struct("*").alias("row"), score.alias("score"))
    return scored.withColumn("toxic", F.col("score") >= 0.5)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a deterministic, bounded sample of texts and labels, stratified by class."""
    doc_labels = labels.dropna(subset="toxic").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    text_size = F.octet_length("text")
    eligible_docs = docs.select("doc_id", "text").filter(
        text_size <= config.sample_bytes // 4
    )

    non_toxic_labels, toxic_labels = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(config.sample_rows)
        for label in (False, True)
    )
    # An id may match many rows, so limit the row count again after the join.
    sort_keys = sample_key, F.xxhash64("text")
    texts = eligible_docs.join(
        F.broadcast(non_toxic_labels.union(toxic_labels)), "doc_id"
    )
    texts = texts.orderBy(*sort_keys).limit(2 * config.sample_rows)
    class_window = Window.partitionBy("toxic").orderBy(*sort_keys)
    cumulative_bytes = F.sum(text_size).over(
        class_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sample = texts.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= config.sample_bytes
    )
    return sample.select(text_bytes(), "toxic")


def _fit(texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig) -> Classifier:
    """Calibrate by cross-validation, then train the dictionaries on the full sample."""
    if is_toxic.all() or not is_toxic.any():
        return _fallback_classifier(len(is_toxic), config)
    words = _words(texts)
    stems = ToxicStems(words, is_toxic)

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        toxic_word_mask = (
            stems.telling_words(train_mask)[words.which]
            & (train_mask & is_toxic)[words.owner]
        )
        class_masks = toxic_word_mask, (train_mask & ~is_toxic)[words.owner]
        return tuple(
            _train_dictionary(words.distinct, words.which[mask], config)
            for mask in class_masks
        )

    threshold_grid = list(product(_LENGTHS, _SAVINGS))
    evidence = np.zeros((len(threshold_grid), len(texts)))
    fold_ids = np.argsort(np.argsort(is_toxic, kind="stable")) % config.folds
    for holdout_mask in np.unique(fold_ids)[:, None] == fold_ids:
        holdout_word_mask = holdout_mask[words.owner]
        holdout_words = TokenizedBatch(
            words.distinct,
            words.which[holdout_word_mask],
            words.owner[holdout_word_mask],
        )
        candidate_ids = np.flatnonzero(np.bincount(holdout_words.which))
        lengths = np.zeros((2, len(words.distinct)))
        for class_lengths, dictionary in zip(
            lengths, train_dictionaries(~holdout_mask)
        ):
            compressed_length = Compressor(dictionary).length
            class_lengths[candidate_ids] = list(
                map(compressed_length, words.distinct.take(candidate_ids).to_pylist())
            )
            candidate_ids = candidate_ids[class_lengths[candidate_ids] <= max(_LENGTHS)]
        for row, (max_length, min_saving) in zip(evidence, threshold_grid):
            flagged = lengths[0] <= np.minimum(max_length, lengths[1] - min_saving)
            row += _compute_evidence(holdout_words, flagged, config.stretch, len(texts))

    fits = [
        (*_fit_logistic(row, is_toxic), thresholds)
        for row, thresholds in zip(evidence, threshold_grid)
    ]
    _, intercept, slope, best_thresholds = min(reversed(fits), key=lambda fit: fit[0])
    dictionaries = train_dictionaries(np.ones_like(is_toxic))
    return Classifier(dictionaries, *best_thresholds, config.stretch, intercept, slope)


def _fallback_classifier(num_examples: int, config: TrainingConfig) -> Classifier:
    return Classifier(
        (b"", b""), 0, 1, config.stretch, -math.log(num_examples + 2), 0.0
    )


class ToxicStems:
    """An inverted index of word prefixes and whole words shared by multiple toxic documents."""

    _LENGTHS = range(4, 13)
    # Minimum log-likelihood gain for a stem, and the penalty per non-toxic document containing it.
    _LEAST_GAIN, _COST = 5.0, math.log(10)
    # Factor applied to a toxic document's weight each time a selected stem covers it.
    _DECAY = 0.6

    def __init__(self, words: TokenizedBatch, is_toxic: np.ndarray) -> None:
        def deduplicate_pairs(
            term_ids: np.ndarray, doc_indices: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            pairs = np.sort(term_ids * np.int64(len(is_toxic)) + doc_indices)
            return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(is_toxic))

        self._toxic = is_toxic
        self._spellings = pc.binary_join_element_wise(words.distinct, b"", b" ")
        self._holders: dict[bytes, np.ndarray] = {}
        word_ids, word_docs = deduplicate_pairs(words.which, words.owner)
        for length in self._LENGTHS:
            stems = pc.binary_slice(self._spellings, 0, length).dictionary_encode()
            stem_ids, stem_docs = deduplicate_pairs(
                stems.indices.to_numpy()[word_ids], word_docs
            )
            doc_freq = np.bincount(stem_ids)
            toxic_freq = np.bincount(stem_ids, is_toxic[stem_docs])
            is_overrepresented = (
                toxic_freq / is_toxic.sum()
                >= 4 * (doc_freq - toxic_freq) / (~is_toxic).sum()
            )
            ends = np.cumsum(doc_freq)
            for stem_id in np.flatnonzero(is_overrepresented & (toxic_freq > 1)):
                matching_docs = stem_docs[
                    ends[stem_id] - doc_freq[stem_id] : ends[stem_id]
                ]
                self._holders[stems.dictionary[stem_id].as_py()] = matching_docs.copy()

    def telling_words(self, train_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the distinct words that start with a stem predictive of toxicity.

        Stems are selected greedily using the documents in ``train_mask``, and a document is
        down-weighted each time a selected stem covers it. This stops a heavily duplicated toxic
        document from contributing all of its benign words.
        """
        weights = (train_mask & self._toxic).astype(float)
        non_toxic_mask = train_mask & ~self._toxic
        surprisal = math.log((train_mask.sum() + 2) / (weights.sum() + 1))

        def compute_gain(stem: bytes) -> float:
            matching_docs = self._holders[stem]
            return (
                weights[matching_docs].sum() * surprisal
                - non_toxic_mask[matching_docs].sum() * self._COST
            )

        heap = sorted((-compute_gain(stem), len(stem), stem) for stem in self._holders)
        selected = np.zeros(len(self._spellings), bool)
        while heap and -heap[0][0] >= self._LEAST_GAIN:
            neg_cached_gain, length, stem = heapq.heappop(heap)
            if compute_gain(stem) < -neg_cached_gain:
                heapq.heappush(heap, (-compute_gain(stem), length, stem))
                continue
            has_prefix = pc.starts_with(self._spellings, stem).to_numpy(
                zero_copy_only=False
            )
            if (has_prefix & ~selected).any():
                selected |= has_prefix
                weights[self._holders[stem]] *= self._DECAY
        return selected


class Compressor:
    """Measures compressed window length with one dictionary, using a deep search for long matches."""

    def __init__(self, dictionary: bytes) -> None:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            search_log=8,
            min_match=6,
            window_log=14,
            hash_log=15,
            chain_log=15,
            write_dict_id=False,
        )
        self._compress = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            compression_params=params,
        ).compress

    def length(self, word: bytes) -> int:
        return len(self._compress(_OPENING + word + _CLOSING))


class Scorer:
    """Applies a classifier, keeping per-word results in an LRU cache."""

    def __init__(self, classifier: Classifier) -> None:
        toxic_compressor, non_toxic_compressor = map(
            Compressor, classifier.dictionaries
        )

        @lru_cache(_WORD_CACHE_SIZE)
        def is_flagged(word: bytes) -> bool:
            length = toxic_compressor.length(word)
            is_short = length <= classifier.most_length
            return (
                is_short
                and non_toxic_compressor.length(word) - length
                >= classifier.least_saving
            )

        self._classifier = classifier
        self._is_suspect = is_flagged

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        flagged = np.fromiter(map(self._is_suspect, words.distinct.to_pylist()), bool)
        evidence = _compute_evidence(
            words, flagged, self._classifier.stretch, len(texts)
        )
        return _sigmoid(self._classifier.intercept + self._classifier.slope * evidence)


def _train_dictionary(
    vocabulary: pa.Array, word_ids: np.ndarray, config: TrainingConfig
) -> bytes:
    """Train a zstandard dictionary on windows sampled evenly from the given word occurrences."""
    step = -(-len(word_ids) // config.sample_windows) or 1
    sampled_words = vocabulary.take(word_ids[::step]).to_pylist()
    windows = [_OPENING + word + _CLOSING for word in sampled_words]
    content = b"".join(windows)
    if len(content) <= 2048 or len(windows) < 16:
        # The trainer rejects input this small, and it all fits in a raw dictionary anyway.
        return content[: config.dictionary_bytes]
    options = {"k": 1000, "d": 8, "f": 18, "level": 5, "split_point": 1.0}
    return zstandard.train_dictionary(
        config.dictionary_bytes, windows, **options
    ).as_bytes()


def _words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into words, also treating ASCII punctuation as a separator."""
    normalised = [text.translate(_PUNCTUATION_TO_SPACE) for text in texts.to_pylist()]
    return split_words(pa.array(normalised, pa.binary()))


def _compute_evidence(
    words: TokenizedBatch, flagged: np.ndarray, span_size: int, num_texts: int
) -> np.ndarray:
    """Return ``log1p`` of each text's maximum flagged count in ``span_size`` consecutive windows."""
    positions = np.flatnonzero(flagged[words.which])
    doc_indices = words.owner[positions]
    positions += doc_indices * span_size
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_counts,
        doc_indices,
        np.searchsorted(positions, positions + span_size) - np.arange(len(positions)),
    )
    return np.log1p(max_counts)


def _fit_logistic(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with a small L2 penalty by Newton's method.

    Returns the loss, intercept and slope.
    """
    design_matrix = np.column_stack([np.ones_like(evidence), evidence])
    weights, penalty = np.zeros(2), 0.05
    for _ in range(30):
        probabilities = _sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - is_toxic) + penalty * weights
        )
    loss = np.logaddexp(0, np.where(is_toxic, -1, 1) * (design_matrix @ weights)).sum()
    return float(loss), *weights.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
