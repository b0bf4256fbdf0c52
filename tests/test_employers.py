"""Test entity resolution of employer names. The company names are synthetic."""

import random
import re
from collections import Counter, defaultdict

from hirelens.operators import employers
from hirelens.plans import market
from hirelens.plans.inputs_sql import CLEANED, normalise_whitespace, null_if_missing
from tests.support import assert_matches_sql, assert_rows_equal, create_df


def resolve_from_counts(
    spark, external_counts: dict, scraped_counts: dict | None = None
):
    sources = [
        create_df(
            spark,
            [(name,) for name in Counter(counts).elements()],
            "company_name string",
        )
        for counts in (external_counts, scraped_counts)
    ]
    return employers.resolve_employers(*sources)


def collect_groups(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for name, group in pairs:
        members[group].add(name)
    return set(map(frozenset, members.values()))


def test_variants_and_typos_resolve_to_canonical_employer(spark):
    name = "Brandel & Fils Société"
    variants = [
        f"{name.upper()} ",
        "Brandel  and Fils Societe",
        f"{name}, Inc.",
        f"{name} Pvt. Ltd",
    ]
    typos = [
        "Brndel & Fils Société",
        "Brnadel & Fils Société Ltd",
        "Brandell & Fils Société",
    ]
    typos += ["Brendel & Fils Société"]
    resolved = resolve_from_counts(
        spark, {name: 60} | dict.fromkeys(variants, 2), Counter([name, *typos])
    )
    expected = [(name, name, "exact", 60, 1, 73)]
    expected += [(variant, name, "form", 2, 0, 73) for variant in variants]
    expected += [(typo, name, "typo", 0, 1, 73) for typo in typos]
    assert_rows_equal(resolved, expected)
    assert_rows_equal(employers.top_employers(resolved), [(1, name, 73, 9)])


def test_keeps_similar_names_separate_and_drops_missing_names(spark):
    distinct = {"Studio 54": 99, "Studio 55": 1, "ABB": 99, "ABC": 1}
    distinct |= {"Marlon Labs": 9, "Marion Labs": 3}
    distinct |= {
        "Marlon Foods": 1,
        "Company": 1,
        "Limited": 1,
        "???": 1,
        "!!!": 1,
        "株式会社": 1,
    }
    resolved = resolve_from_counts(
        spark, distinct | dict.fromkeys([None, "", " ", " N/A"], 5)
    )
    assert_rows_equal(
        resolved.select("company_name", "employer"), [(name, name) for name in distinct]
    )


def test_only_rare_names_are_treated_as_typos(spark):
    distinct = {"Carlton Data": 400, "Carton Data": 400, "Brandel": 501, "Barndel": 500}
    distinct |= {"Nordlake": 90, "Nordlak": 10, "SAP": 1, "SPA": 1}
    canonical = {"Fieldstone": 100, "Oakmere": 1, "IBM": 300}
    typos = {"Feldstone": 10, "Oakmer": 1, "IMB": 2, "IBN": 1}
    expected = [(name, name) for name in distinct | canonical]
    expected += zip(typos, ["Fieldstone", "Oakmere", "IBM", "IBM"])
    resolved = resolve_from_counts(spark, distinct | canonical | typos)
    assert_rows_equal(resolved.select("company_name", "employer"), expected)


def test_detects_typo_in_very_long_name(spark):
    name = "".join(random.Random(14).choices("abcdef", k=50_000))
    resolved = resolve_from_counts(spark, {name: 2, name[:49_000] + name[49_001:]: 1})
    assert_rows_equal(
        resolved.select("matched_by", "employer_postings"), [("exact", 3), ("typo", 3)]
    )


def test_partition_count_scales_with_total_name_length(spark, monkeypatch, plans):
    monkeypatch.setattr(employers, "_LETTERS_PER_TASK", 3)
    resolved = resolve_from_counts(
        spark, {"Fieldstone": 60, "Feldstone": 1, "Fieldstane": 1}
    )
    assert_rows_equal(
        resolved.select("employer", "employer_postings"), [("Fieldstone", 62)] * 3
    )
    partition_counts = re.findall(
        r"hashpartitioning\(pattern#\w+, (\d+)\)", "".join(plans)
    )
    assert set(partition_counts) == {"10"}


def test_ranking_is_independent_of_partition_count(spark, awkward_dir, monkeypatch):
    expected = market.top_employers(spark, awkward_dir).collect()
    monkeypatch.setattr(employers, "_LETTERS_PER_TASK", 20)
    assert_rows_equal(market.top_employers(spark, awkward_dir), expected)


def test_groups_match_brute_force(spark):
    def get_single_deletions(name):
        return {name[:i] + name[i + 1 :] for i in range(len(name))}

    def get_min_frequency_ratio(typo, candidate):
        mismatches = [i for i, (a, b) in enumerate(zip(typo, candidate)) if a != b]
        is_transposition = (
            sorted(typo) == sorted(candidate)
            and len(mismatches) == 2
            and mismatches[1] == mismatches[0] + 1
        )
        if is_transposition or typo in get_single_deletions(candidate):
            return 10 if counts[typo] > 2 else 1
        is_insertion_or_substitution = candidate in get_single_deletions(typo) or (
            len(typo) == len(candidate) and len(mismatches) == 1
        )
        return 50 if is_insertion_or_substitution else float("inf")

    def find_canonical_name(name):
        candidates = [
            other
            for other in counts
            if counts[other] >= counts[name] * get_min_frequency_ratio(name, other)
        ]
        best = max(
            [name, *candidates], key=lambda other: (counts[other], len(other), other)
        )
        return name if best == name else find_canonical_name(best)

    rng = random.Random(13)
    names = ["".join(rng.choices("xyz", k=rng.randint(6, 8))) for _ in range(400)]
    counts = {name: rng.choice([1, 1, 1, 2, 7, 50, 120]) for name in names}
    actual_groups = collect_groups(
        resolve_from_counts(spark, counts).select("company_name", "employer").collect()
    )
    assert actual_groups == collect_groups(
        (name, find_canonical_name(name)) for name in counts
    )
    assert 50 < len(actual_groups) < len(counts) - 50


def test_counts_each_posting_with_company_name_once(spark, data_dir):
    resolved = market.resolve_employers(spark, data_dir)
    counts_sql = f"""
        SELECT company_name, count(*) FILTER (bought) AS external_postings,
               count(*) FILTER (NOT bought) AS scraped_postings
        FROM (SELECT company_name, true AS bought FROM external_postings
              UNION ALL SELECT company_name, false FROM {CLEANED})
        WHERE {null_if_missing(normalise_whitespace("company_name"))} IS NOT NULL GROUP BY company_name"""
    counts_df = resolved.select("company_name", "external_postings", "scraped_postings")
    assert_matches_sql(counts_df, counts_sql, data_dir)

    posting_counts = Counter()
    variant_counts = Counter()
    for row in resolved.collect():
        posting_counts[row["employer"]] += (
            row["external_postings"] + row["scraped_postings"]
        )
        variant_counts[row["employer"]] += 1
    assert_rows_equal(
        resolved.select("employer", "employer_postings").distinct(),
        posting_counts.items(),
    )
    top_names = sorted(posting_counts, key=lambda name: (-posting_counts[name], name))[
        :15
    ]
    expected = [
        (rank, name, posting_counts[name], variant_counts[name])
        for rank, name in enumerate(top_names, 1)
    ]
    assert_rows_equal(market.top_employers(spark, data_dir), expected)
