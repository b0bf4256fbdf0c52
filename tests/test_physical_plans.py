"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from hirelens.plans import inputs, market, skills
from hirelens.plans.catalogue import named_queries
from hirelens.primitives import joins
from hirelens.sources.tables import RAW_POSTINGS
from tests.support import get_physical_plan, settings, write_table


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def test_segment_query_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(market.top_cities(spark, small_dir))
    assert "EqualTo(job_country,United States)" in plan
    assert "EqualTo(job_title_short,Data Analyst)" in plan
    assert (
        "struct<job_title_short:string,job_country:string,job_location:string>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_cleaning_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(inputs.cleaned(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("EvalPython|InArrow|InPandas", plan)


def test_unused_columns_are_pruned_before_deduplication_shuffle(spark, small_dir):
    plan = get_physical_plan(skills.top_skills(spark, small_dir))
    assert plan.count("partial_first(") == len(["job_title", "required_skills"])


@pytest.mark.parametrize(
    "name", ["skill_mentions", "standardise_skills", "skill_cooccurrence"]
)
def test_skill_lists_are_decoded_once(spark, small_dir, plans, name):
    named_queries()[name](spark, small_dir).collect()
    assert "".join(plans).count("split(") == 1


def test_exploratory_report_scans_input_twice(spark, small_dir, plans):
    market.exploratory_report(spark, small_dir).collect()
    assert len(re.findall(r"FileScan.*external_postings", "\n".join(plans))) == 2


def test_read_repartitions_only_tables_with_few_files(spark, tmp_path):
    for file_index in range(spark.sparkContext.defaultParallelism):
        assert "Exchange" in get_physical_plan(
            RAW_POSTINGS.read(spark, tmp_path, spread=True)
        )
        write_table(tmp_path / f"{file_index}.parquet", [{}], RAW_POSTINGS.schema)
    assert "Exchange" not in get_physical_plan(
        RAW_POSTINGS.read(spark, tmp_path, spread=True)
    )


def test_joining_group_totals_uses_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, F.sha2(F.hex("id"), 256)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert re.search(r"Join\(skew=true\)", get_physical_plan(joined_df))


def test_broadcast_hint_applies_only_within_row_limit(spark):
    df = spark.range(10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        at_limit_plan, over_limit_plan = (
            get_physical_plan(
                spark.range(5).join(joins.broadcast_if_small(df, row_count), "id")
            )
            for row_count in (joins.MAX_BROADCAST_ROWS, joins.MAX_BROADCAST_ROWS + 1)
        )
    assert "Broadcast" in at_limit_plan
    assert "Broadcast" not in over_limit_plan
