"""Salary models trained on the postings that disclose pay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import extract_words
from hirelens.models import ridge
from hirelens.models.holdout import is_held_out
from hirelens.operators.market import BENEFITS
from hirelens.operators.segments import with_role
from hirelens.primitives.joins import attach
from hirelens.storage.scratch import materialise, release, materialise_as_parquet

# Smaller amounts are hourly rates or data errors.
MIN_ANNUAL_SALARY = 1000.0
_SKILL_PREFIX = "skill="
_BASELINE_KEYS = ("job_title_short", "job_country")
_CATEGORICAL_COLUMNS = (*_BASELINE_KEYS, "job_location", "company_name", *BENEFITS)


@dataclass(frozen=True)
class SalaryEstimates:
    """Salary estimates for all postings, with mean absolute errors of log salary on the holdout set.

    The baseline predicts the mean log salary for a posting's role and country.
    """

    estimates: DataFrame
    model_error: float | None
    baseline_error: float | None


def estimate_salaries(
    external_postings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-3
) -> SalaryEstimates:
    """Regress log salary on role, location, employer, benefits, year, title words and skills.

    The model has one coefficient for every feature value in the training set, however rare.
    Unseen values contribute nothing, and estimates are clipped to the training salary range.
    """
    salary = F.col("salary_year_avg")
    is_labelled = salary >= MIN_ANNUAL_SALARY
    split = (
        F.when(is_labelled & is_held_out(), "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    postings = external_postings.withColumns(
        {"split": split, "features": _posting_features()}
    )
    postings = postings.withColumn("label", F.log(salary))
    train = postings.filter(F.col("split") == "train")
    train = materialise(train.select("features", *_BASELINE_KEYS, "label"))
    coefficients = ridge.fit_coefficients(train, F.lit(True), penalty, tolerance)
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()

    output_columns = ["posting_id", "split", "salary_year_avg"]
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    prediction = F.coalesce(clipped, F.log(F.lit(MIN_ANNUAL_SALARY)))
    predicted = ridge.predict(
        postings, coefficients, [*output_columns, *_BASELINE_KEYS, "label"]
    )
    predicted = materialise_as_parquet(predicted.withColumn("prediction", prediction))
    errors = _mean_absolute_errors(train, predicted.filter(F.col("split") == "test"))
    release(train, coefficients)
    estimates = predicted.select(
        *output_columns, F.exp("prediction").alias("estimated_salary")
    )
    return SalaryEstimates(estimates, *errors)


def skill_pay_effects(
    country_postings: DataFrame,
    min_postings: int = 20,
    penalty: float = 1.0,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Estimate each skill's multiplicative effect on pay, controlling for role and other skills.

    The model includes every role, and every skill in at least ``min_postings`` salaried postings.
    """
    salary = F.col("salary_year_avg")
    features = F.array_append(
        _add_feature_prefix("job_skills", _SKILL_PREFIX),
        F.concat(F.lit("role="), "role"),
    )
    examples = materialise(
        with_role(country_postings)
        .filter(salary >= MIN_ANNUAL_SALARY)
        .select(features.alias("features"), F.log(salary).alias("label"))
    )
    is_skill = F.col("feature").startswith(_SKILL_PREFIX)
    is_common = F.col("postings") >= min_postings
    coefficients = ridge.fit_coefficients(
        examples, ~is_skill | is_common, penalty, tolerance
    )
    return coefficients.filter(is_skill).select(
        F.substr("feature", F.lit(len(_SKILL_PREFIX) + 1)).alias("skill"),
        "postings",
        F.exp("coefficient").alias("pay_factor"),
    )


def _posting_features() -> Column:
    values = {name: F.col(name) for name in _CATEGORICAL_COLUMNS} | {
        "year": F.year("job_posted_date")
    }
    categorical_features = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in values.items()
    ]
    title_words = _add_feature_prefix(extract_words(F.col("job_title")), "word=")
    return F.concat(
        F.array(*categorical_features),
        title_words,
        _add_feature_prefix("job_skills", _SKILL_PREFIX),
    )


def _add_feature_prefix(names: Column | str, prefix: str) -> Column:
    return F.transform(
        F.array_distinct(names), lambda name: F.concat(F.lit(prefix), name)
    )


def _mean_absolute_errors(
    train: DataFrame, test: DataFrame
) -> tuple[float | None, float | None]:
    group_means = train.groupBy(*_BASELINE_KEYS).agg(F.avg("label").alias("baseline"))
    baseline = F.coalesce("baseline", train.agg(F.avg("label")).scalar())
    scored = attach(test, group_means, _BASELINE_KEYS).withColumn("baseline", baseline)
    absolute_errors = (
        F.abs(F.col(column) - F.col("label")) for column in ("prediction", "baseline")
    )
    return tuple(scored.agg(*map(F.avg, absolute_errors)).first())
