"""Tests for URL rule matching and its Bloom filter. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if

from runrate.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from runrate.llm.url_filter import classify_urls
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

RULES_SCHEMA = "url string, verdict string"


def make_pages(spark, urls, ids=None):
    return documents(spark, urls, ids).withColumnRenamed("text", "url")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rule_rows = [
        ("net/", "block"),
        ("Example.NET/en/", "allow"),
        ("https://a.example/x?q", "block"),
    ]
    cases = {
        "http://WWW.Example.net/en/a?b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.a.example/xyz#/f": ("É.a.example", "/xyz", "a.example/x", "block"),
        "a://b.example/c://net/": ("b.example", "/c://net/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages(spark, list(cases)), spark.createDataFrame(rule_rows, RULES_SCHEMA)
    )
    assert collect_by_doc_id(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_matches_brute_force_even_with_saturated_bloom_filter(spark, max_blocks):
    rng = random.Random(6)

    def random_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = {
        random_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(60)
    }
    pages = [random_host_and_path(4, 5) for _ in range(500)]

    def brute_force_classify(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            ("".join(best_match), rules[best_match]) if best_match else (None, "block")
        )

    rules_df = spark.createDataFrame(
        [("".join(rule), verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    pages_df = make_pages(spark, [f"http://{host}{path}" for host, path in pages])
    classified_df = classify_urls(
        pages_df, rules_df, default="block", max_blocks=max_blocks
    )
    assert collect_by_doc_id(classified_df, "rule", "verdict") == [
        brute_force_classify(*page) for page in pages
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter(keys_df.filter("id < 20000"), 20_000)
    might_contain = bloom.might_contain(col("blocks"), col("key"))
    matched_df = keys_df.withColumn("blocks", bloom.blocks).filter(might_contain)
    true_positives, false_positives = matched_df.agg(
        count_if(col("id") < 20_000), count("*") - 20_000
    ).first()
    assert true_positives == 20_000 and false_positives < 200


def test_plan_has_no_python_udfs_or_per_row_bloom_filter_copies(spark, sample_source):
    pages_df = spark.read.parquet(f"{sample_source}/pages.parquet")
    plan = get_physical_plan(
        classify_urls(
            pages_df, spark.createDataFrame([("net/", "block")], RULES_SCHEMA)
        )
    )
    assert "Python" not in plan and "Subquery" in plan
    assert not re.search(r"\[id=#\d+\] AS ", plan)


def test_handles_edge_case_rules_duplicates_long_urls_and_extra_columns(spark):
    rule_rows = [
        ("a.example", "allow"),
        ("a.example", "block"),
        ("b.example", None),
        (None, "block"),
    ]
    rules_df = with_conflicting_columns(
        spark.createDataFrame([*rule_rows, ("/", "block")], RULES_SCHEMA)
    )
    long_url = f"h://{'x.' * 50_000}b.example/{'y' * 100_000}"
    pages_df = make_pages(
        spark, ["h://a.example", "h://a.example", long_url, "h:///"], [None] * 4
    )
    rows = classify_urls(
        with_conflicting_columns(pages_df, "rule", "host"), rules_df
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert Counter((row.rule, row.verdict) for row in rows) == {
        ("a.example", "block"): 2,
        ("b.example", "block"): 1,
        (None, "allow"): 1,
    }


def test_handles_empty_input(spark):
    rules_df = spark.createDataFrame([("net/", "block")], RULES_SCHEMA)
    pages_df = make_pages(spark, ["http://net/"])
    assert collect_by_doc_id(
        classify_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert classify_urls(make_pages(spark, []), rules_df).collect() == []
