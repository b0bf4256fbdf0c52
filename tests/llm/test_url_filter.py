"""Test URL filtering rules. The URLs are synthetic."""

import random

import duckdb
import pytest

from hirelens.llm import queries
from hirelens.llm.queries_sql import URL_VERDICTS
from hirelens.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import add_conflicting_columns, write_corpus
from tests.support import assert_rows_equal, create_df

URL_VERDICT_CASES = [
    (
        "x://WWW.Example.com/en/1?/fr/",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/#x",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/es/a://b\nc", "net", "/es/a://b\nc", "net/es/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    (
        "http://" + "a." * 9000 + "net/fr/",
        "a." * 9000 + "net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def assert_verdicts_match_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_rows_equal(
            queries.url_verdicts(spark, data_dir), conn.sql(URL_VERDICTS).fetchall()
        )


def test_known_urls_with_null_and_duplicate_ids(spark, tmp_path, without_python):
    rows = [(page_id, *case) for page_id in (None, 1, 1) for case in URL_VERDICT_CASES]
    data_dir = write_corpus(tmp_path, pages=[row[:2] for row in rows])
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir), [(row[0], *row[2:]) for row in rows]
    )
    assert_verdicts_match_sql(spark, data_dir)


def test_generated_page_verdicts_match_sql(spark, sample_dir):
    assert_verdicts_match_sql(spark, sample_dir)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_colliding_prefixes_and_tied_rules_match_brute_force(spark, prefix_bytes):
    rng = random.Random(1)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_length)))
        return (
            host,
            ("/" + "".join(rng.choices("x/", k=max_length)))[
                : rng.randint(0, max_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(4)) for _ in range(150)
    ]
    url_parts = [random_host_and_path(5) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        expected.append((page_id, host, path, rule, verdict))

    urls = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    pages = add_conflicting_columns(create_df(spark, urls, "page_id long, url string"))
    rules_df = create_df(
        spark, [*rules, ("allow", None, "/"), (None, "a", "/")], RULE_SCHEMA
    )
    assert_rows_equal(apply_url_rules(pages, rules_df, "block", prefix_bytes), expected)


def test_uses_default_verdict_without_rules(spark):
    pages = create_df(spark, [(1, "http://a.com/")], "page_id long, url string")
    empty_rules_df = create_df(spark, [], RULE_SCHEMA)
    assert_rows_equal(
        apply_url_rules(pages, empty_rules_df), [(1, "a.com", "/", None, "allow")]
    )
