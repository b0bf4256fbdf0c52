"""Market basket analysis of skill lists: pair lift, frequent itemsets and learning paths.

Every analysis starts from :func:`build_skill_baskets`, which deduplicates skill sets so that each
is processed once, however many postings share it.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.numbers import percent
from hirelens.functions.text import nested_literal
from hirelens.primitives.joins import attach
from hirelens.primitives.small_tables import create_literal_table
from hirelens.storage.scratch import materialise, materialise_as_parquet

# Larger baskets are split into blocks of this size to bound the work per row.
_TILE_SIZE = 64
_LONG_BASKET_THRESHOLD = 16


def build_skill_baskets(postings: DataFrame, column: str = "job_skills") -> DataFrame:
    """Return each distinct, sorted ``skills`` set with a ``basket`` ID and ``postings`` count."""
    return _merge_duplicate_baskets(postings, F.array_distinct(column), F.count("*"))


def count_skill_pairs(baskets: DataFrame, frequent_skills: DataFrame) -> DataFrame:
    """Count co-occurrences of ``frequent_skills`` as ``skill_a``, ``skill_b`` and ``together``.

    This is a tiled sparse matrix product. A short basket is a single tile. A long one is split
    into blocks, whose tiles are repartitioned across all tasks. Each task pre-aggregates its tiles
    before the pair counts are shuffled.
    """
    pruned_baskets = _prune_infrequent_skills(baskets, frequent_skills)
    is_short = F.size("skills") <= _TILE_SIZE
    short_tiles = pruned_baskets.filter(is_short).selectExpr(
        "skills AS left", "skills", "postings"
    )
    blocks = (
        _explode_baskets(pruned_baskets.filter(~is_short))
        .groupBy(
            "basket", "postings", F.floor(F.col("position") / _TILE_SIZE).alias("block")
        )
        .agg(F.collect_list("skill").alias("skills"))
    )
    left_blocks = blocks.select("basket", "block", "skills").toDF(
        "basket", "earlier", "left"
    )
    long_tiles = (
        blocks.withColumn("earlier", F.explode(F.sequence(F.lit(0), F.col("block"))))
        .join(left_blocks, ["basket", "earlier"])
        .select("left", "skills", "postings")
    )
    return (
        short_tiles.union(_repartition_round_robin(long_tiles))
        .withColumn("skill_a", F.explode("left"))
        .withColumn("skill_b", F.explode("skills"))
        .filter(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("together"))
    )


def skill_pair_lift(
    external_postings: DataFrame, min_support_count: int = 5
) -> DataFrame:
    """Compute confidence and lift for skill pairs in at least ``min_support_count`` postings."""
    baskets = build_skill_baskets(external_postings)
    frequent_skills = _frequent_skills(baskets, min_support_count)
    pairs = count_skill_pairs(baskets, frequent_skills).filter(
        F.col("together") >= min_support_count
    )
    for suffix in "ab":
        pairs = attach(
            pairs,
            frequent_skills.toDF(f"skill_{suffix}", f"postings_{suffix}"),
            [f"skill_{suffix}"],
        )

    pair_count = F.col("together").cast("double")
    marginal_product = F.col("postings_a").cast("double") * F.col("postings_b")
    return pairs.withColumns(
        {
            "confidence_ab": pair_count / F.col("postings_a"),
            "confidence_ba": pair_count / F.col("postings_b"),
            "lift": pair_count
            * baskets.agg(F.sum("postings")).scalar()
            / marginal_product,
        }
    )


def frequent_skill_sets(
    external_postings: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    max_size: int = 5,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` skills listed by at least ``min_support`` of all postings.

    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one skill at a time and only frequent
    ones are extended, so even a long basket yields few candidates. Counts are exact.
    """
    baskets = build_skill_baskets(external_postings)
    total = _total_postings(baskets)
    min_count = math.ceil(total * min_support)
    pruned_baskets = _prune_infrequent_skills(
        baskets, _frequent_skills(baskets, min_count)
    )

    item_cols, itemsets_by_size = ["skill_1"], []
    prefixes = _extend_itemsets(
        pruned_baskets.withColumn("used", F.lit(0)), item_cols[0]
    )
    # A long basket can contain very many itemsets, so repartition its prefixes to avoid skew.
    is_long = F.size("skills") > _LONG_BASKET_THRESHOLD
    occurrences = prefixes.filter(~is_long).union(
        _repartition_round_robin(prefixes.filter(is_long))
    )
    for size in range(2, max_size + 1):
        item_cols.append(f"skill_{size}")
        occurrences = _extend_itemsets(occurrences, item_cols[-1])
        support = occurrences.groupBy(item_cols).agg(
            F.sum("postings").alias("postings")
        )
        frequent_itemsets = materialise_as_parquet(
            support.filter(F.col("postings") >= min_count)
        )
        itemsets_by_size.append(
            frequent_itemsets.select(F.array(*item_cols).alias("skills"), "postings")
        )
        if frequent_itemsets.isEmpty():
            break
        occurrences = occurrences.join(frequent_itemsets, item_cols, "left_semi")

    return reduce(DataFrame.union, itemsets_by_size).select(
        "skills",
        F.size("skills").alias("set_size"),
        "postings",
        percent("postings", F.lit(total)).alias("pct_of_postings"),
    )


def skill_learning_path(segment: DataFrame, steps: int = 10) -> DataFrame:
    """Build a learning path by greedily picking the skill that fully covers the most new postings.

    Ties are broken by overall demand. Postings without skills are excluded.
    """
    baskets = build_skill_baskets(segment).filter(F.size("skills") > 0)
    total = _total_postings(baskets)
    # Baskets longer than the path can never be covered, but still count towards skill demand.
    coverable_baskets = baskets.filter(F.size("skills") <= steps).select(
        "skills", "postings", F.lit(0)
    )
    demand = _frequent_skills(baskets, 1).select(F.array("skill"), F.lit(0), "postings")
    candidates = coverable_baskets.union(demand).toDF("skills", "gain", "listed")

    learned_skills, path, covered = [], [], 0
    for step in range(1, steps + 1):
        missing_skills = F.array_except(
            "skills", nested_literal(learned_skills, "array<string>")
        )
        best = (
            candidates.withColumn("skills", missing_skills)
            .filter(F.size("skills") == 1)
            .groupBy(F.col("skills")[0].alias("skill"))
            .agg(F.sum("gain").alias("gain"), F.sum("listed").alias("listed"))
            .orderBy(F.desc("gain"), F.desc("listed"), "skill")
            .first()
        )
        if best is None:
            break
        learned_skills.append(best["skill"])
        covered += best["gain"]
        path.append((step, best["skill"], best["gain"], covered, covered / total * 100))
    schema = "step int, skill string, newly_covered bigint, covered bigint, covered_pct double"
    return create_literal_table(segment.sparkSession, schema, path)


def _merge_duplicate_baskets(
    df: DataFrame, skills: Column, posting_count: Column
) -> DataFrame:
    baskets = df.groupBy(F.sort_array(skills).alias("skills")).agg(
        posting_count.alias("postings")
    )
    return materialise(baskets.withColumn("basket", F.monotonically_increasing_id()))


def _prune_infrequent_skills(
    baskets: DataFrame, frequent_skills: DataFrame
) -> DataFrame:
    """Remove skills too rare to appear in any result, and merge baskets that become identical."""
    pruned_baskets = (
        _explode_baskets(baskets)
        .join(frequent_skills, "skill", "left_semi")
        .groupBy("basket", "postings")
        .agg(F.collect_list("skill").alias("skills"))
    )
    return _merge_duplicate_baskets(pruned_baskets, F.col("skills"), F.sum("postings"))


def _total_postings(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("postings")).first()[0] or 0


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "basket", "postings", F.posexplode("skills").alias("position", "skill")
    )


def _frequent_skills(baskets: DataFrame, min_postings: int) -> DataFrame:
    counts = (
        _explode_baskets(baskets)
        .groupBy("skill")
        .agg(F.sum("postings").alias("postings"))
    )
    return materialise(counts.filter(F.col("postings") >= min_postings))


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _extend_itemsets(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Extend each itemset by exploding the skills after offset ``used`` into ``item_col``."""
    remaining_skills = F.slice("skills", F.col("used") + 1, F.size("skills"))
    extended = occurrences.select(
        "*", F.posexplode(remaining_skills).alias("skipped", item_col)
    )
    return extended.withColumn("used", F.col("used") + F.col("skipped") + 1).drop(
        "skipped"
    )
