"""Score texts with a log-bilinear language model (Mnih and Teh, 2012).

The embeddings of the two preceding tokens, each multiplied by a position-specific matrix, predict
the embedding of the next token. The model is trained by noise-contrastive estimation (NCE): each
task runs gradient descent on its own partition, and the tasks' parameters are averaged after each
shard of the corpus.

The model size does not grow with the corpus, because it predicts *units* (word classes). The most
frequent words each have their own unit, and all other words are hashed to a unit by suffix. A word's
probability is that of its unit, normalised exactly over all units, times its relative frequency
within the unit across the whole corpus. Each suffix unit reserves a pseudocount of 0.5 for an unseen
word, so the probabilities at each position sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import (
    TokenizedBatch,
    flatten_binary_array,
    apply_text_udf,
    cache_per_worker,
    iter_chunks,
    split_words,
    text_bytes,
    count_words,
)
from hirelens.storage.scratch import release, materialise_as_parquet

END = 0
_PSEUDOCOUNT = 0.5
_MAX_VOCAB_WORD_LENGTH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Counts for at most ``listed_words`` frequent words are broadcast to every task, and the rest are
    looked up with a join. The top ``word_units`` broadcast words each get their own unit.
    """

    word_units: int = 767
    ending_units: int = 256
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.2
    averagings: int = 3
    listed_words: int = 1 << 18
    seed: int = 0


class Vocabulary:
    """Holds the most frequent words and their counts in descending order, and maps any word to a unit."""

    def __init__(
        self, words: pa.Array, counts: np.ndarray, config: TrainingConfig
    ) -> None:
        self._words = words
        self._counts = np.append(counts, 0)
        self._own = min(config.word_units, len(words))
        self._endings = config.ending_units
        self.units = 1 + self._endings + self._own

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Out-of-vocabulary words have a count of 0."""
        ranks = pc.index_in(words, self._words).fill_null(len(self._words)).to_numpy()
        data, lengths = flatten_binary_array(words)
        last_idx = np.cumsum(lengths) - 1
        suffixes = data[last_idx] + 256 * data[last_idx - 1].astype(np.int64) * (
            lengths > 1
        )
        suffix_buckets = (suffixes * 0x9E3779B1 >> 16) % self._endings
        units = 1 + np.where(ranks < self._own, self._endings + ranks, suffix_buckets)
        return units, self._counts[ranks]

    def unseen_mass(self) -> np.ndarray:
        """Return the pseudocount that each unit reserves for an unseen word."""
        return np.repeat([0, _PSEUDOCOUNT, 0], [1, self._endings, self._own])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a DataFrame of every ``word`` and its ``count``, plus the in-memory state."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    documents: int
    vocabulary: Vocabulary
    masses: np.ndarray
    parameters: np.ndarray


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count and train on every token in the ``text`` column, treating null texts as empty.

    Texts are split on ASCII whitespace, with A to Z lowercased, and followed by one end token.
    Duplicate rows count once per occurrence. An empty input produces an untrained model.
    """
    counts_df = materialise_as_parquet(count_words(docs, F.lit(0)).drop("group"))
    is_end = F.length("word") == 0
    totals_df = counts_df.agg(
        F.sum("count"), F.count("*"), F.max(F.when(is_end, F.col("count")))
    )
    num_tokens, num_distinct_tokens, num_docs = (
        total or 0 for total in totals_df.first()
    )

    words = counts_df.filter(~is_end)
    vocab_table = _most_frequent_words(words, config.listed_words)
    vocab_words = vocab_table["word"].combine_chunks().cast(pa.binary())
    vocabulary = Vocabulary(vocab_words, vocab_table["count"].to_numpy(), config)
    unit_counts = _smoothed_unit_counts(words, vocabulary) + vocabulary.unseen_mass()
    unit_counts[END] = num_docs + _PSEUDOCOUNT

    parameters = Network.initial(vocabulary.units, config)
    shard_id = F.pmod(F.xxhash64("text", F.lit(config.seed)), F.lit(config.averagings))
    for round_idx in range(config.averagings):
        shard_df = docs.filter(shard_id == round_idx)
        parameters = _run_training_round(
            shard_df, vocabulary, unit_counts, parameters, config, round_idx
        )
    return LanguageModel(
        words,
        num_tokens,
        num_distinct_tokens,
        num_docs,
        vocabulary,
        unit_counts,
        parameters,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a
    unigram baseline with add-0.5 smoothing. A null or empty text consists of just the end token.
    """
    get_scorer = cache_per_worker(
        docs.sparkSession, Scorer, model.vocabulary, model.masses, model.parameters
    )
    partial_scores = apply_text_udf(
        lambda texts: get_scorer().score(texts), Scorer.RESULT
    )
    # Materialising fixes the generated row ids, which keep duplicate rows distinct downstream.
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = docs.select(row_id, "doc_id", partial_scores.alias("it"))
    partial_df = materialise_as_parquet(indexed_df.select("row", "doc_id", "it.*"))

    oov_df = partial_df.select("row", F.explode("unlisted").alias("word")).join(
        model.counts, "word"
    )
    oov_totals_df = oov_df.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + _PSEUDOCOUNT)).alias("more_logs"),
    )
    n_tokens = F.col("words") + 1
    n_known_words = F.col("known") + F.col("more_known")
    unseen_log_counts = (F.col("words") - n_known_words) * math.log10(_PSEUDOCOUNT)
    log_counts = (
        F.col("logs")
        + F.col("more_logs")
        + unseen_log_counts
        + math.log10(model.documents + _PSEUDOCOUNT)
    )
    log_total = math.log10(model.tokens + _PSEUDOCOUNT * (model.distinct_tokens + 1))
    scores_df = materialise_as_parquet(
        partial_df.join(oov_totals_df, "row", "left")
        .fillna(0, ["more_known", "more_logs"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (n_known_words + int(model.documents > 0)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            (log_counts + F.col("units")).alias("score"),
        )
    )
    release(partial_df)
    return scores_df


def _most_frequent_words(words: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` short words by descending count, using a histogram to set the cutoff."""
    short_words_df = words.filter(F.length("word") <= _MAX_VOCAB_WORD_LENGTH)
    count_bin = F.floor(F.log2("count") * 8)
    histogram = sorted(
        short_words_df.groupBy(count_bin).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in histogram)
    selected_bins = [
        row[0] for row, total in zip(histogram, cumulative_sizes) if total <= max_words
    ]
    top_words = short_words_df.filter(
        count_bin >= min(selected_bins, default=math.inf)
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _smoothed_unit_counts(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Sum the word counts for each unit, adding a pseudocount of 0.5 per word."""
    get_vocabulary = cache_per_worker(words.sparkSession, lambda: vocabulary)

    @F.arrow_udf("bigint")
    def look_up_units(word_batch: pa.Array) -> pa.Array:
        return pa.array(get_vocabulary().look_up(word_batch.cast(pa.binary()))[0])

    units_df = words.select(look_up_units("word").alias("unit"), "count")
    unit_counts = np.zeros(vocabulary.units)
    for unit, count in (
        units_df.groupBy("unit").agg(F.sum(F.col("count") + _PSEUDOCOUNT)).collect()
    ):
        unit_counts[unit] = count
    return unit_counts


def _run_training_round(
    docs: DataFrame,
    vocabulary: Vocabulary,
    unit_counts: np.ndarray,
    parameters: np.ndarray,
    config: TrainingConfig,
    round_idx: int,
) -> np.ndarray:
    """Train on each partition from ``parameters`` and average the results, weighted by token count."""
    get_vocabulary = cache_per_worker(docs.sparkSession, lambda: vocabulary)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(
            [config.seed, round_idx, TaskContext.get().partitionId()]
        )
        learning_rate = config.learning_rate / (1 + round_idx)
        # A plain copy would keep the unpickled dtype object, for which ``add.at`` has no fast path.
        network = Network(parameters.astype(np.float32))
        trainer = NceTrainer(
            network, unit_counts, config.noise_samples, learning_rate, rng
        )
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                words = split_words(texts)
                trainer.learn(
                    build_trigrams(
                        words, get_vocabulary().look_up(words.distinct)[0], len(texts)
                    )[0]
                )
        if trainer.seen:
            yield pa.record_batch(
                {
                    "row": np.arange(len(parameters)),
                    "seen": np.full(len(parameters), trainer.seen),
                    "vector": list(trainer.network.parameters),
                }
            )

    schema = "row bigint, seen bigint, vector array<float>"
    partition_params_df = docs.select(text_bytes()).mapInArrow(train_partition, schema)
    weight = F.col("seen").cast("double")
    components = (F.col("vector")[i] for i in range(config.dimensions))
    means = [F.sum(component * weight) / F.sum(weight) for component in components]
    averaged = sorted(partition_params_df.groupBy("row").agg(F.array(*means)).collect())
    return (
        np.array([vector for _, vector in averaged], np.float32)
        if averaged
        else parameters
    )


def build_trigrams(
    words: TokenizedBatch, units: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit trigrams, with rows for positions t-2, t-1 and t, and each token's text index."""
    target = np.full(len(words.which) + num_texts, END, np.int32)
    target[np.arange(len(words.which)) + words.owner] = units[words.which]
    prev1 = np.roll(target, 1)
    prev2 = np.where(prev1 == END, END, np.roll(prev1, 1))
    return np.stack([prev2, prev1, target]), np.cumsum(prev1 == END) - 1


class Network:
    """Named views into a single parameter matrix.

    The last component of a prediction is fixed at one, so the last component of a target embedding
    acts as its bias.
    """

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        dim = parameters.shape[1]
        self.contexts, self.targets = np.split(parameters[: -2 * dim], 2)
        self.mixers = parameters[-2 * dim :].reshape(2, dim, dim)

    @staticmethod
    def initial(num_units: int, config: TrainingConfig) -> np.ndarray:
        """Return initial parameters that predict each unit by its unigram frequency alone."""
        dim = config.dimensions
        contexts = np.random.default_rng(config.seed).normal(0, 0.1, (num_units, dim))
        projection = np.diag([*[1] * (dim - 1), 0])
        return np.vstack(
            [contexts, np.zeros_like(contexts), projection / 2, projection]
        ).astype(np.float32)

    def contributions(self) -> np.ndarray:
        """Return each unit's contribution to the prediction from context positions t-2 and t-1."""
        projected = self.contexts @ self.mixers
        projected[..., -1] = 0.5
        return projected


class NceTrainer:
    """Minimises the NCE loss with AdaGrad, sampling noise from the unigram distribution of units.

    A unit's score is an offset from its log-frequency, which cancels against the noise term.
    """

    _SHARING_NOISE = 32
    _LARGEST_STEP = 4096

    def __init__(
        self,
        network: Network,
        unit_counts: np.ndarray,
        noise_samples: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        self.network, self.seen = network, 0
        self._noise_samples = noise_samples
        self._rate = learning_rate
        self._chance = rng
        self._frequencies = unit_counts / unit_counts.sum()
        self._squares = np.full_like(network.parameters, 0.1)

    def learn(self, examples: np.ndarray) -> None:
        """Run one shuffled pass over the trigrams, in mini-batches that grow as training progresses."""
        examples = examples[:, self._chance.permutation(examples.shape[1])]
        while examples.size:
            batch_size = min(max(256, self.seen // 16), self._LARGEST_STEP)
            batch = examples[:, :batch_size]
            examples = examples[:, batch_size:]
            num_groups = -(-batch.shape[1] // self._SHARING_NOISE)
            noise_shape = (num_groups, self._noise_samples)
            noise = self._chance.choice(
                len(self._frequencies), noise_shape, p=self._frequencies
            )
            padded_indices = np.arange(num_groups * self._SHARING_NOISE).reshape(
                num_groups, -1
            )
            grad = self.gradient(batch.take(padded_indices, axis=1, mode="wrap"), noise)
            self._squares += grad * grad
            self.network.parameters -= self._rate * grad / np.sqrt(self._squares)
            self.seen += batch.shape[1]

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the NCE loss gradient for groups of trigrams, each sharing one row of ``noise`` units."""
        network, (prev2, prev1, target) = self.network, examples
        prev2_contrib, prev1_contrib = network.contributions()
        predicted = prev2_contrib.take(prev2, axis=0) + prev1_contrib.take(
            prev1, axis=0
        )
        positives = network.targets.take(target, axis=0)
        negatives = network.targets.take(noise, axis=0)

        def data_probability(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(noise.shape[1])))

        grad_positive = (
            data_probability(np.einsum("gbd,gbd->gb", predicted, positives))[..., None]
            - 1
        )
        grad_negative = data_probability(predicted @ negatives.transpose(0, 2, 1))
        grad_predicted = grad_positive * positives + grad_negative @ negatives
        grad_predicted[..., -1] = 0

        grad = Network(np.zeros_like(network.parameters))
        _scatter_add_rows(grad.targets, target, grad_positive * predicted)
        _scatter_add_rows(
            grad.targets, noise, grad_negative.transpose(0, 2, 1) @ predicted
        )
        for position, units in enumerate((prev2, prev1)):
            grad_contrib = _scatter_add_rows(
                np.zeros_like(network.contexts), units, grad_predicted
            )
            grad.contexts += grad_contrib @ network.mixers[position].T
            grad.mixers[position] = network.contexts.T @ grad_contrib
        return grad.parameters


class Scorer:
    """Computes the exactly normalised probability of a unit given the two preceding units.

    A logit is the sum of one term per context unit, so the softmax denominators for all context
    pairs can be computed with a single matrix product.
    """

    RESULT = (
        "words bigint, known bigint, logs double, units double, unlisted array<binary>"
    )

    def __init__(
        self, vocabulary: Vocabulary, unit_counts: np.ndarray, parameters: np.ndarray
    ) -> None:
        network = Network(parameters.astype(float))
        self._vocabulary = vocabulary
        logit_terms = network.contributions() @ network.targets.T
        self._far, self._near = logit_terms - logit_terms.max(axis=2, keepdims=True)
        self._log_sums = np.log(
            (np.exp(self._far) * unit_counts) @ np.exp(self._near).T
        )

    def log_rates(
        self, prev2: np.ndarray, prev1: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return log10 of each target unit's probability divided by its smoothed count."""
        logits = self._far[prev2, target] + self._near[prev1, target]
        return (logits - self._log_sums[prev2, prev1]) / math.log(10)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return per-text sums over units and vocabulary words, plus the out-of-vocabulary words to join."""
        words = split_words(texts)
        units, counts = self._vocabulary.look_up(words.distinct)
        trigrams, text_indices = build_trigrams(words, units, len(texts))
        log_counts = np.where(counts > 0, np.log10(counts + _PSEUDOCOUNT), 0)
        oov_positions = np.flatnonzero((counts == 0)[words.which])
        n_words, n_oov = (
            np.bincount(indices, minlength=len(texts))
            for indices in (words.owner, words.owner[oov_positions])
        )
        oov_words = words.distinct.take(words.which[oov_positions])
        columns = {
            "words": n_words,
            "known": n_words - n_oov,
            "logs": np.bincount(
                words.owner, log_counts[words.which], len(texts)
            ).astype(float),
            "units": np.bincount(text_indices, self.log_rates(*trigrams)),
            "unlisted": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(n_oov)), oov_words
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Add vectors to the given matrix rows in place, using flat indices as ``add.at`` is fast only in 1-D."""
    flat_indices = (
        np.arange(matrix.size).reshape(matrix.shape).take(row_indices, axis=0)
    )
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), vectors.ravel())
    return matrix
