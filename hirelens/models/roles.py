"""Classify job titles into standard roles.

The model is a decision list (Yarowsky, 1994): each short phrase predicts the role it co-occurs with
most often, and a title is classified by its most reliable phrase. The rules are stored in a
DataFrame, so neither the vocabulary nor the set of roles has to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import find_all, extract_words
from hirelens.models.holdout import is_held_out
from hirelens.primitives.joins import attach
from hirelens.primitives.ranking import count_by_key
from hirelens.storage.scratch import materialise

_MAX_PHRASE_WORDS = 4


@dataclass(frozen=True)
class RoleModel:
    """A decision list with one rule per phrase, falling back to ``commonest_role`` on no match."""

    rules: DataFrame
    commonest_role: str | None

    @classmethod
    def fit(cls, examples: DataFrame) -> RoleModel:
        """Fit the model on ``job_title`` and ``role`` pairs, weighted by ``postings``."""
        phrases = _explode_phrases(examples)
        phrase_counts = phrases.groupBy("phrase", "role").agg(
            F.sum("postings").alias("hits")
        )
        # Smooth with a pseudo-count so a phrase seen once can't outrank a nearly always correct one.
        reliability = F.max("hits") / (F.sum("hits") + 1)
        role = F.max(F.struct("hits", "role"))["role"]
        vote = F.struct(reliability.alias("reliability"), role.alias("role"))
        role_counts = examples.groupBy("role").agg(F.sum("postings").alias("postings"))
        most_common = role_counts.orderBy(F.desc("postings"), "role").first()
        return cls(
            phrase_counts.groupBy("phrase").agg(vote.alias("vote")),
            most_common and most_common["role"],
        )

    def predict(self, titles: DataFrame) -> DataFrame:
        """Add a ``predicted_role`` column based on ``job_title``."""
        # Titles explode into several phrases per word, so key them by a surrogate ID, not the text.
        titles_with_id = materialise(
            titles.withColumn("_title", F.monotonically_increasing_id())
        )
        votes = attach(
            _explode_phrases(titles_with_id), self.rules, ["phrase"], "inner"
        )
        top_votes = votes.groupBy("_title").agg(
            F.max("vote")["role"].alias("predicted_role")
        )
        role = F.coalesce("predicted_role", F.lit(self.commonest_role))
        predictions = titles_with_id.join(top_votes, "_title", "left")
        return predictions.select(*titles.columns, role.alias("predicted_role"))


@dataclass(frozen=True)
class ClassifiedTitles:
    """The predicted role of every title, and the model's accuracy on held-out postings."""

    titles: DataFrame
    accuracy: float | None

    def with_roles(self, cleaned_postings: DataFrame) -> DataFrame:
        """Add ``job_title_short`` to the scraped postings so they can be used in role reports."""
        scraped_titles = self.titles.filter(F.col("origin") == "scraped")
        roles = scraped_titles.select(
            "job_title", F.col("predicted_role").alias("job_title_short")
        )
        return attach(cleaned_postings, roles, ["job_title"])


def classify_roles(
    external_postings: DataFrame, cleaned_postings: DataFrame
) -> ClassifiedTitles:
    """Train on the external postings and predict a standard role for the titles of both sources."""
    title_counts = materialise(
        external_postings.filter(F.col("job_title").isNotNull())
        .groupBy(
            "job_title",
            F.col("job_title_short").alias("role"),
            is_held_out().alias("test"),
        )
        .agg(F.count("*").alias("postings"))
    )
    examples = title_counts.filter(F.col("role").isNotNull())
    model = RoleModel.fit(examples.filter(~F.col("test")))

    external_titles = title_counts.groupBy("job_title").agg(
        F.sum("postings").alias("postings")
    )
    titles = external_titles.select(F.lit("external").alias("origin"), "*").union(
        count_by_key(cleaned_postings, "job_title").select(F.lit("scraped"), "*")
    )
    classified = materialise(model.predict(titles))

    predictions = classified.filter(F.col("origin") == "external").drop(
        "origin", "postings"
    )
    test_predictions = examples.filter("test").join(predictions, "job_title")
    num_correct = F.when(
        F.col("role") == F.col("predicted_role"), F.col("postings")
    ).otherwise(0)
    return ClassifiedTitles(
        classified,
        test_predictions.agg(F.sum(num_correct) / F.sum("postings")).first()[0],
    )


def _explode_phrases(titles: DataFrame) -> DataFrame:
    """Explode ``job_title`` into one row per distinct ``phrase``.

    Phrases are n-grams of up to four words, plus skip-grams pairing the first word with each word.
    Seniority comes first in a title and may be far from the word that names the occupation.
    """
    words = F.col("_words")
    ngrams = (
        find_all(
            F.array_join(words, " "),
            rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{extra_words}}}))",
            1,
        )
        for extra_words in range(_MAX_PHRASE_WORDS)
    )
    skip_grams = F.transform(words, lambda word: F.concat_ws(" ... ", words[0], word))
    phrases = F.explode(F.array_distinct(F.concat(*ngrams, skip_grams)))
    return titles.withColumn("_words", extract_words(F.col("job_title"))).withColumn(
        "phrase", phrases
    )
