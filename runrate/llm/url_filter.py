"""Classify URLs against allowlist and blocklist rules, using only built-in functions.

Each URL is expanded into a few candidate rule keys: its host and parent domains, each combined with
prefixes of its path. A blocked Bloom filter of the rules discards nearly all non-matching keys. A
page with no remaining keys is classified during the scan and never shuffled. The rest go through
an exact hash join with the rules, which removes the false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    equal_null,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from runrate.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from runrate.llm.columns import let, temp_column_name, stored, with_lookup, with_outputs

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def canonicalize_url(url: Column) -> Column:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, n), lit(""))
        for n in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return struct(lowercase_host.alias("host"), path.alias("path"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by canonical ``key``, with their verdict, label count and path length."""
    has_scheme = col("url").rlike("^[^/?#]*://")
    parsed_url = canonicalize_url(
        when(has_scheme, col("url")).otherwise(concat(lit("://"), "url"))
    )
    is_blocked = bool_or(~equal_null("verdict", lit(ALLOW)))
    return (
        rules.select(parsed_url.alias("place"), "verdict")
        .filter(col("place.host") != "")
        .groupBy("place.host", "place.path")
        .agg(when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"))
        .select(
            concat("host", "path").alias("key"),
            "verdict",
            size(split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_chars"),
        )
    )


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build keys from ``host`` and ``path`` for the label counts and path lengths that rules use."""
    depths, lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(lengths, lambda length: left("path", length))

    def combine_with_domains(path_prefixes: Column) -> Column:
        return transform(
            array_distinct(domains),
            lambda domain: transform(
                path_prefixes, lambda prefix: concat(domain, prefix)
            ),
        )

    return flatten(let(array_distinct(prefixes), combine_with_domains))


def _match_longest_rules(
    candidates: DataFrame, normalized_rules: DataFrame
) -> DataFrame:
    """Return the longest matching rule for each distinct array of candidate ``keys``."""
    longest_match = F.max(
        struct(F.length("key"), "labels", col("key").alias("rule"), "verdict")
    )
    return (
        candidates.distinct()
        .withColumn("key", explode("keys"))
        .join(normalized_rules.hint("shuffle_hash"), "key")
        .groupBy("keys")
        .agg(longest_match.alias("best"))
        .select(col("keys").alias("key"), "best.rule", "best.verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add each page's canonical ``host`` and ``path``, the matching ``rule``, and a ``verdict``.

    ``rules`` has a ``url`` such as ``example.com/de/``, with or without a scheme, and a
    ``verdict``. A rule matches its host and all subdomains if its path is a prefix of the page's.
    The longest rule takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches nothing. Rules
    without a host are ignored. A rule blocks unless all of its rows say ``allow``. Every page is
    returned, including duplicates, regardless of URL length; either table may be empty.
    """
    normalized_rules = stored(_normalize_rules(rules))
    rule_stats = normalized_rules.agg(
        count("*"), collect_set("labels"), collect_set("path_chars")
    )
    n_rules, label_counts, path_lengths = rule_stats.first()
    bloom = BlockedBloomFilter(normalized_rules, n_rules, max_blocks)

    blocks_col = temp_column_name()
    keys_col = temp_column_name()
    hits = F.filter(
        _candidate_keys(label_counts, path_lengths),
        lambda k: bloom.might_contain(col(blocks_col), k),
    )
    parsed_pages = with_outputs(
        pages,
        canonicalize_url(col(url)),
        lambda parsed: {"host": parsed["host"], "path": parsed["path"]},
    )
    # The Bloom filter is referenced once and then dropped, so Spark never copies it into a row.
    probed = (
        parsed_pages.withColumn(blocks_col, bloom.blocks)
        .withColumn(keys_col, hits)
        .drop(blocks_col)
    )

    def build_outputs(match: Column) -> dict[str, Column]:
        return {
            "rule": match["rule"],
            "verdict": coalesce(match["verdict"], lit(default)),
        }

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    unmatched = probed.filter(size(keys_col) == 0).withColumns(build_outputs(no_match))
    candidates = probed.filter(size(keys_col) > 0)
    matched_rules = _match_longest_rules(
        candidates.select(col(keys_col).alias("keys")), normalized_rules
    )
    classified = with_lookup(
        candidates, col(keys_col), matched_rules, build_outputs, per_text=False
    )
    return unmatched.drop(keys_col).union(classified.drop(keys_col))
