"""Queries that train and apply machine learning models on job postings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hirelens.models import pay, profiles, roles
from hirelens.operators.demand import skill_share_by_role
from hirelens.operators.mentions import normalise_skill_column
from hirelens.operators.segments import DEFAULT_COUNTRY
from hirelens.plans import inputs
from hirelens.storage.scratch import materialise

log = logging.getLogger(__name__)


def estimate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the salary of every external posting, training on those that disclose one."""
    result = pay.estimate_salaries(inputs.read_external_repartitioned(spark, data_dir))
    log.info(
        "Test error of log pay: model %s, baseline %s",
        result.model_error,
        result.baseline_error,
    )
    return result.estimates


def skill_pay_effects(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Estimate each skill's salary effect in one country, controlling for role and other skills."""
    return pay.skill_pay_effects(inputs.read_country_postings(spark, data_dir, country))


def classify_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each job title into a standard role so both sources can be grouped consistently."""
    result = roles.classify_roles(
        inputs.external(spark, data_dir), inputs.cleaned(spark, data_dir)
    )
    log.info("Held-out accuracy of the role model: %s", result.accuracy)
    return result.titles


def scraped_skill_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's share of scraped postings per role, predicting roles from job titles."""
    cleaned = materialise(
        inputs.cleaned(spark, data_dir).select("job_title", "required_skills")
    )
    postings = roles.classify_roles(
        inputs.external(spark, data_dir), cleaned
    ).with_roles(cleaned)
    return skill_share_by_role(
        postings.withColumn("job_skills", normalise_skill_column(postings))
    )


def skill_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to the nearest of eight skill profile clusters."""
    result = profiles.skill_profile_clusters(
        inputs.read_external_repartitioned(spark, data_dir)
    )
    for cluster in result.clusters:
        log.info("Cluster %d has %d postings, led by %s", *cluster)
    return result.assignments
