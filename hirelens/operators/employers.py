"""Entity resolution for employer names, so that rankings count employers rather than spellings.

Names are first normalised to a key that ignores case, accents, spacing, punctuation and legal
suffixes. A key is then linked to the most frequent key one edit away, if it is rare enough relative
to that key to be a typo. To avoid pairwise comparison, edit patterns serve as blocking keys, and
each pattern keeps only its most frequent key, since no other candidate could be selected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.csv_text import null_if_missing_marker
from hirelens.functions.location import city_of
from hirelens.functions.text import find_all, tidy, strip_accents
from hirelens.primitives import quantiles
from hirelens.primitives.components import connected_components
from hirelens.primitives.joins import attach
from hirelens.primitives.ranking import top_n, top_n_per_group
from hirelens.storage.scratch import materialise, materialise_as_parquet
from hirelens.vocabulary import LEGAL_SUFFIXES, UNKNOWN

_LETTERS_PER_TASK = 250_000


@dataclass(frozen=True)
class TypoRule:
    """Minimum posting-count ratios for treating one name as a typo of a more frequent name.

    Deletions and transpositions (``slip_ratio``) rarely produce another real name; insertions and
    substitutions (``change_ratio``) do so more often. For names with at most ``rare_postings``
    postings, ``slip_ratio`` is replaced by 1. Names shorter than ``telling_length`` are close to
    many real names, so their ratio is scaled by ``(telling_length / key_length) ** 2``.
    """

    slip_ratio: float = 10
    change_ratio: float = 50
    rare_postings: int = 2
    telling_length: int = 6


def resolve_employers(
    external: DataFrame, cleaned: DataFrame, rule: TypoRule = TypoRule()
) -> DataFrame:
    """Map each company name to a canonical ``employer``, with posting counts per source.

    The canonical name is the employer's most frequent spelling. ``matched_by`` records how each
    name matches it: ``exact``, ``form`` (case, spacing, legal suffix) or ``typo``. Blank names and
    missing-value markers are dropped.
    """
    names = external.select("company_name", F.lit(True).alias("is_external")).union(
        cleaned.select("company_name", F.lit(False))
    )
    spellings = materialise(
        names.groupBy("company_name")
        .agg(
            F.count("*").alias("postings"),
            F.count_if("is_external").alias("external_postings"),
        )
        .withColumn("name", null_if_missing_marker(tidy(F.col("company_name"))))
        .withColumn("key", normalise_employer_name(F.col("name")))
    ).filter(F.col("name").isNotNull())

    keys = spellings.groupBy("key").agg(F.sum("postings").alias("key_postings"))
    groups = connected_components(_find_typo_links(keys, rule)).toDF("key", "group")
    grouped_keys = keys.join(groups, "key", "left").withColumn(
        "group", F.coalesce("group", "key")
    )
    members = materialise(attach(spellings, grouped_keys, ["key"]))

    name = F.col("name")
    name_priority = F.struct(
        "key_postings",
        F.length("key"),
        "postings",
        (name != F.upper(name)) & (name != F.lower(name)),
        -F.length(name),
        "name",
        "key",
    )
    employers = members.groupBy("group").agg(
        F.max(name_priority).alias("best"), F.sum("postings").alias("employer_postings")
    )
    matched_by = (
        F.when(F.col("company_name") == F.col("best.name"), "exact")
        .when(F.col("key") == F.col("best.key"), "form")
        .otherwise("typo")
    )
    return attach(members, employers, ["group"]).select(
        "company_name",
        F.col("best.name").alias("employer"),
        matched_by.alias("matched_by"),
        "external_postings",
        (F.col("postings") - F.col("external_postings")).alias("scraped_postings"),
        "employer_postings",
    )


def top_employers(resolved: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` employers from :func:`resolve_employers` by total posting count."""
    employers = resolved.groupBy("employer").agg(
        F.max("employer_postings").alias("postings"), F.count("*").alias("spellings")
    )
    return top_n(employers, [F.desc("postings"), "employer"], n)


def employer_profiles(
    postings: DataFrame, resolved: DataFrame, cities: int = 3, skills: int = 5
) -> DataFrame:
    """Return each employer's spellings, posting count, exact median salary, top cities and skills.

    ``postings`` is the ``combined_postings`` table, and ``resolved`` is the output of
    :func:`resolve_employers` for its company names.
    """
    names = materialise_as_parquet(resolved.select("company_name", "employer"))
    salary_counts = postings.groupBy(
        "company_name", F.col("salary_usd").alias("value")
    ).count()
    grouped_salaries = salary_counts.join(names, "company_name").groupBy(
        "employer", "value"
    )
    salary_stats = quantiles.summarise(
        materialise(grouped_salaries.agg(F.sum("count").alias("n"))),
        ["employer"],
        postings=quantiles.count_rows(),
        salary_count=quantiles.count_values(),
        median_salary=quantiles.median(),
    )

    def count_by_employer(item: Column) -> DataFrame:
        items = postings.select("company_name", item.alias("item")).dropna()
        item_counts = items.groupBy(items.columns).count().join(names, "company_name")
        return item_counts.groupBy("employer", "item").agg(
            F.sum("count").alias("count")
        )

    def collect_top_items(counts: DataFrame, n: int, output_col: str) -> DataFrame:
        top_items = top_n_per_group(counts, ["employer"], [F.desc("count"), "item"], n)
        sorted_items = F.sort_array(F.collect_list(F.struct("rank", "item")))["item"]
        return top_items.groupBy("employer").agg(sorted_items.alias(output_col))

    city = F.when(F.col("origin") == "external", city_of(F.col("city"))).otherwise(
        F.col("city")
    )
    city_counts = count_by_employer(F.explode(F.array_remove(F.array(city), UNKNOWN)))
    spellings = F.sort_array(F.collect_list("company_name")).alias("spellings")
    aggregates = [
        names.groupBy("employer").agg(spellings),
        salary_stats,
        city_counts.groupBy("employer").agg(F.count("*").alias("cities")),
        collect_top_items(city_counts, cities, "top_cities"),
        collect_top_items(
            count_by_employer(F.explode_outer("skills")), skills, "top_skills"
        ),
    ]
    profiles = reduce(lambda acc, df: acc.join(df, "employer", "left"), aggregates)
    empty_array = F.array().cast("array<string>")
    array_cols = {
        name: F.coalesce(name, empty_array) for name in ("top_cities", "top_skills")
    }
    return profiles.fillna(0, "cities").withColumns(array_cols)


def normalise_employer_name(name: Column) -> Column:
    """Normalise a name to lowercase alphanumerics, without accents or trailing legal suffixes."""
    folded = F.replace(strip_accents(F.lower(name)), F.lit("&"), F.lit(" and "))
    separator_pattern = r"[^\p{L}\p{M}\p{N}]++"
    words = F.trim(
        F.regexp_replace(F.translate(folded, ".", ""), separator_pattern, " ")
    )
    key = F.regexp_replace(
        words, rf"(?: and)?(?: (?:{'|'.join(LEGAL_SUFFIXES)})\b)++\z| ", ""
    )
    return F.coalesce(F.nullif(key, F.lit("")), name)


def _find_typo_links(keys: DataFrame, rule: TypoRule) -> DataFrame:
    """Return each likely typo (``typed_key``) paired with its correction (``meant_key``)."""
    key = F.col("key")
    # Patterns far outnumber keys, so they carry an ordered ID ("standing") instead of the key text.
    ranked = materialise(
        keys.withColumn("key_length", F.length(key))
        .orderBy("key_postings", "key_length", key)
        .withColumn("standing", F.monotonically_increasing_id())
    )
    # Every character generates patterns, so partition by character count, not the session default.
    total_chars = ranked.agg(F.sum("key_length")).first()[0] or 0
    num_partitions = total_chars // _LETTERS_PER_TASK + 1
    edits = materialise(
        _edit_pattern_hashes(ranked.repartition(num_partitions, "standing"))
    )
    length_penalty = F.greatest(
        F.pow(rule.telling_length / F.col("key_length"), 2), F.lit(1.0)
    )
    slip_ratio = F.when(
        F.col("key_postings") > rule.rare_postings, rule.slip_ratio
    ).otherwise(1)
    find_matches = partial(_matches, edits, num_partitions)
    slips = find_matches(
        length_penalty * slip_ratio, meant=["dropped", "swapped"], typed=["whole"]
    )
    changes = find_matches(
        length_penalty * rule.change_ratio,
        meant=["whole", "blank"],
        typed=["dropped", "blank"],
    )
    links = slips.union(changes).groupBy("typed").agg(F.max("meant").alias("meant"))
    for side in ("typed", "meant"):
        links = links.join(
            ranked.select("standing", key).toDF(side, f"{side}_key"), side
        )
    # Hashes can collide, so verify on the key text. A transposition is two Levenshtein edits.
    verified = links.filter(F.levenshtein("typed_key", "meant_key", 2) >= 0)
    return verified.select("typed_key", "meant_key")


def _matches(
    edits: DataFrame, tasks: int, ratio: Column, meant: list[str], typed: list[str]
) -> DataFrame:
    """Return key ID pairs where one key's ``typed`` pattern equals another's ``meant`` pattern.

    The ``meant`` key must rank higher and have at least ``ratio`` times as many postings.
    """

    def explode_patterns(df: DataFrame, columns: list[str]) -> DataFrame:
        exploded = df.withColumn("pattern", F.explode(F.array(*columns))).dropna(
            subset="pattern"
        )
        return exploded.repartition(tasks, "pattern")

    postings = F.col("key_postings")
    top_keys = (
        explode_patterns(edits, meant)
        .groupBy("pattern")
        .agg(F.max("standing").alias("meant"), F.max(postings).alias("meant_postings"))
    )
    is_typo = (F.col("meant") > F.col("standing")) & (
        F.col("meant_postings") >= postings * ratio
    )
    matches = (
        explode_patterns(edits, typed)
        .join(top_keys.hint("shuffle_hash"), "pattern")
        .filter(is_typo)
    )
    return matches.select(F.col("standing").alias("typed"), "meant")


def _edit_pattern_hashes(ranked_keys: DataFrame) -> DataFrame:
    """Hash each key with each character in turn deleted, wildcarded or transposed with the next.

    A string's hash is the XOR of its (position, character) hashes, so each edit takes constant
    time and the total cost is linear in the key length. Digits are never edited.
    """
    exploded_chars = F.posexplode(find_all(F.col("key"), ".")).alias("at", "letter")
    chars = ranked_keys.select("standing", "key_postings", "key_length", exploded_chars)
    key_window = Window.partitionBy("standing").orderBy("at")
    prefix_window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def xor(*hashes: Column) -> Column:
        return reduce(lambda acc, x: acc.bitwiseXOR(x), hashes)

    pos = F.col("at")
    char = F.col("letter")
    next_char = F.lead("letter").over(key_window)
    char_hash = F.xxhash64(pos, char)
    shifted_hash = F.xxhash64(pos - 1, char)
    key_hash = F.bit_xor(char_hash).over(full_window)
    prefix_hash = xor(F.bit_xor(char_hash).over(prefix_window), char_hash)
    shifted_suffix_hash = xor(
        F.bit_xor(shifted_hash).over(full_window),
        F.bit_xor(shifted_hash).over(prefix_window),
    )
    swap_hashes = [F.xxhash64(i, c) for i in (pos, pos + 1) for c in (char, next_char)]

    def null_if_digit(edited_chars: Column, pattern: Column) -> Column:
        return F.when(~edited_chars.rlike(r"\p{N}"), pattern)

    return chars.withColumns(
        {
            "whole": F.when(pos == 0, key_hash),
            "dropped": null_if_digit(char, xor(prefix_hash, shifted_suffix_hash)),
            "blank": null_if_digit(char, xor(key_hash, char_hash, F.xxhash64(pos))),
            "swapped": null_if_digit(
                F.concat(char, next_char), xor(key_hash, *swap_hashes)
            ),
        }
    )
