"""Stratified corpus sampling that meets target token shares by source, language and topic at once.

Tokens are summed per stratum, one for each combination of the three. Iterative proportional fitting
(Deming and Stephan, 1940) then scales the strata's sampling probabilities to each set of targets in
turn until they converge, and every document is sampled with the probability of its stratum.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import nested_literal, find_all
from hirelens.primitives.joins import attach
from hirelens.primitives.running import SMALL_GROUP_ROWS
from hirelens.storage.scratch import materialise, release, materialise_as_parquet

# Keywords used to infer a topic when the corpus has no topic labels.
TOPIC_WORDS = {
    "careers": (
        "applicant",
        "career",
        "employer",
        "hiring",
        "job",
        "salary",
        "vacancy",
    ),
    "computing": (
        "api",
        "code",
        "database",
        "key",
        "password",
        "server",
        "software",
        "token",
    ),
    "legal": (
        "copyright",
        "liability",
        "licence",
        "license",
        "licensed",
        "rights",
        "warranty",
    ),
    "science": (
        "experiment",
        "hypothesis",
        "measurement",
        "research",
        "theorem",
        "theory",
    ),
    "web": ("com", "cookies", "email", "http", "https", "org", "website", "www"),
}
DEFAULT_TOPIC = "general"


@dataclass(frozen=True)
class TargetShares:
    """Target token shares for the values of one column.

    A value's share is proportional to ``weight * tokens ** exponent``, where the weight comes from
    ``weights`` and falls back to ``default``. An exponent of 0 sets shares by weight alone, 1
    preserves the corpus distribution, and anything in between flattens it.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if min([self.default, self.exponent, *self.weights.values()]) < 0:
            raise ValueError("Weights and exponents can't be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        configured_weight = F.try_element_at(
            nested_literal(dict(self.weights), "map<string,double>"), value
        )
        return F.coalesce(configured_weight, F.lit(self.default)) * F.pow(
            tokens, self.exponent
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Target shares and the ``fraction`` of the corpus's tokens to keep.

    By default sources get equal shares, low-resource languages are upweighted, and the topic
    distribution is preserved. Fitting converges when an iteration reallocates no more than
    ``tolerance`` of the token budget.
    """

    source: TargetShares = TargetShares()
    lang: TargetShares = TargetShares(exponent=0.7)
    topic: TargetShares = TargetShares(exponent=1.0)
    fraction: float = 0.5
    topic_words: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: TOPIC_WORDS
    )
    tolerance: float = 1e-3
    most_sweeps: int = 500
    seed: int = 0


_STRATUM_COLUMNS = ["topic", "lang", "source"]


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the rows of ``docs`` selected by :func:`build_sampling_plan`."""
    return _with_sample_flag(docs, config).filter("selected").select("row.*")


def build_sampling_plan(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, stratum, ``n_tokens``, ``probability`` and ``selected`` flag.

    A token is an alphanumeric run or any other single non-whitespace character. The topic is the
    one with the most distinct keywords in the text, with ties broken by name. A null source or
    language is treated as a regular value. A text that is null or has no tokens is never selected.
    The random draw depends only on the seed, id and text, so it is deterministic and identical for
    duplicate rows.

    Sampling is without replacement. A value with fewer tokens than its target contributes what it
    has, and source targets take precedence when targets conflict.
    """
    return _with_sample_flag(docs, config).select(
        "row.doc_id", *reversed(_STRATUM_COLUMNS), "n_tokens", "probability", "selected"
    )


def rake_probabilities(strata: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a fitted sampling ``probability`` to ``strata``, whose ``tokens`` must be positive."""
    tokens = F.col("tokens")
    probability = F.col("probability")
    token_counts = materialise(strata)
    budget = (token_counts.agg(F.sum(tokens)).first()[0] or 0) * config.fraction
    state = token_counts.withColumn("probability", F.lit(min(1.0, config.fraction)))

    is_small = token_counts.count() <= SMALL_GROUP_ROWS
    total_weights = {}
    for column in _STRATUM_COLUMNS:
        weight = (
            getattr(config, column).weight(F.col(column), F.sum(tokens)).alias("weight")
        )
        total_weights[column] = (
            token_counts.groupBy(column).agg(weight).agg(F.sum("weight")).first()[0]
            or 1
        )

    def compute_scale(column: str, group_sum: Callable[[Column], Column]) -> Column:
        target_tokens = getattr(config, column).weight(
            F.col(column), group_sum(tokens)
        ) * (budget / total_weights[column])
        factor = F.try_divide(target_tokens, group_sum(tokens * probability))
        return F.coalesce(factor, F.lit(0.0)).alias("scale")

    checkpoint = token_counts
    for _ in range(config.most_sweeps):
        state = state.withColumn("earlier", probability)
        for column in _STRATUM_COLUMNS:
            # A window avoids a broadcast, but is only safe when the table is known to be small.
            if is_small:
                window = Window.partitionBy(column)
                state = state.select(
                    "*",
                    compute_scale(column, lambda values: F.sum(values).over(window)),
                )
            else:
                state = attach(
                    state,
                    state.groupBy(column).agg(compute_scale(column, F.sum)),
                    [column],
                )
            scaled = F.least(probability * F.col("scale"), F.lit(1.0))
            state = state.withColumn("probability", scaled).drop("scale")
        state = materialise(state)
        release(checkpoint)
        checkpoint = state
        token_delta = state.agg(
            F.sum(tokens * F.abs(probability - F.col("earlier")))
        ).first()[0]
        if (token_delta or 0) <= budget * config.tolerance:
            raked = materialise_as_parquet(state.select(*strata.columns, probability))
            release(checkpoint)
            return raked
    raise ArithmeticError(
        f"The probabilities did not settle in {config.most_sweeps} sweeps"
    )


def _with_sample_flag(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    stratified = _with_strata(docs, config.topic_words)
    strata = stratified.groupBy(_STRATUM_COLUMNS).agg(F.sum("n_tokens").alias("tokens"))
    sampling_rates = rake_probabilities(
        strata.filter(F.col("tokens") > 0), config
    ).drop("tokens")
    probability = F.coalesce(
        F.when(F.col("n_tokens") > 0, F.col("probability")), F.lit(0.0)
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "row.doc_id", "row.text"), 11
    )
    rows = attach(stratified, sampling_rates, _STRATUM_COLUMNS).withColumn(
        "probability", probability
    )
    return rows.withColumn(
        "selected", hash_bits / float(1 << 53) < F.col("probability")
    )


def _with_strata(
    docs: DataFrame, topic_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each document as a ``row`` struct with its stratum columns and ``n_tokens``."""

    def match_keywords(words_col: str, keywords: Sequence[str]) -> Column:
        return F.array_intersect(
            words_col, nested_literal(sorted(keywords), "array<string>")
        )

    text = F.lower(F.coalesce("text", F.lit("")))
    tokens = find_all(text, r"[\p{IsAlphabetic}\p{N}]++|\S")
    rows = docs.select(F.struct("*").alias("row"), tokens.alias("tokens")).select(
        "row",
        F.size("tokens").cast("long").alias("n_tokens"),
        match_keywords(
            "tokens", [word for words in topic_words.values() for word in words]
        ).alias("clues"),
    )
    # The smallest key is chosen: most keyword matches, then the default topic, then by name.
    topic_sort_keys = [
        F.struct(
            (-F.size(match_keywords("clues", words))).alias("lack"),
            F.lit(topic != DEFAULT_TOPIC).alias("special"),
            F.lit(topic).alias("topic"),
        )
        for topic, words in {DEFAULT_TOPIC: (), **topic_words}.items()
    ]
    topic = F.array_min(F.array(*topic_sort_keys))["topic"].alias("topic")
    return rows.select("row", "n_tokens", topic, "row.lang", "row.source")
