"""Test operators optimized for scale against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from runrate.operators import cleaning, client_groups, cross_sell, profiling
from runrate.operators.frames import create_dataframe
from tests.support import make_df, order, collect_sorted_rows


def brute_force_client_groups(edges):
    groups = {client: {client} for client, _ in edges}
    for (client_a, subscription_a), (client_b, subscription_b) in combinations(
        edges, 2
    ):
        if (
            subscription_a == subscription_b
            and subscription_a is not None
            and groups[client_a] is not groups[client_b]
        ):
            merged = groups[client_a] | groups[client_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((client, min(group), len(group)) for client, group in groups.items())


def test_linked_client_groups_match_brute_force(spark):
    rng = random.Random(6)
    chain_edges = [
        (client, n) for n, pair in enumerate(pairwise(range(300))) for client in pair
    ]
    star_edges = [(client, 5000) for client in range(1000, 1200)]
    random_edges = [
        (rng.randrange(-80, 0), rng.randrange(6000, 6090)) for _ in range(130)
    ]
    isolated_edges = [(2000, None), (2001, None), (2002, 7000), (2002, 7000)]
    edges = chain_edges + star_edges + random_edges + isolated_edges
    rows = [
        order(
            client_id=client,
            subscription_id="NULL" if subscription is None else str(subscription),
        )
        for client, subscription in edges
    ]
    invalid_date_order = order(client_id=2000, subscription_id="5000", orderdate="soon")

    orders_df = cleaning.cast_orders(
        make_df(spark, "raw_orders", [*rows, invalid_date_order])
    )
    assert collect_sorted_rows(
        client_groups.linked_client_groups(orders_df)
    ) == brute_force_client_groups(edges)


@pytest.mark.parametrize(("min_clients", "tile_size"), [(1, 256), (2, 4), (3, 7)])
def test_product_pairs_match_brute_force_with_skewed_baskets(
    spark, min_clients, tile_size
):
    rng = random.Random(7)
    baskets = [rng.sample(range(60), size) for size in [60, 45, 30, *[1, 2, 3, 5] * 10]]
    rows = [
        (client, str(item), f"category {item % 4}")
        for client, basket in enumerate(baskets)
        for item in basket
    ]
    edge_case_rows = [rows[0], (0, "99", None), (500, None, None)]
    schema = "client_id bigint, product_id string, product_cat_desc string"
    purchases_df = create_dataframe(spark, rows + edge_case_rows, schema)

    buyer_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert collect_sorted_rows(
        cross_sell.product_pairs(purchases_df, min_clients, tile_size)
    ) == [
        (
            a,
            b,
            n,
            buyer_counts[a],
            buyer_counts[b],
            pytest.approx(n * len(baskets) / buyer_counts[a] / buyer_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_clients and a % 4 != b % 4
    ]


def test_numeric_profile_matches_numpy_across_range_partitions(spark, many_ranges):
    rng = random.Random(8)
    columns = {
        "spread": [rng.uniform(-5, 5) for _ in range(502)],
        "spiked": [rng.choice([0.01, rng.expovariate(1), None]) for _ in range(502)],
        "far_out": [1e9 + rng.randrange(50) for _ in range(502)],
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_dataframe(spark, list(zip(*columns.values())), schema)
    for name, *actual in collect_sorted_rows(
        profiling.profile_numeric(df, list(columns))
    ):
        values = np.array([value for value in columns[name] if value is not None])
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected = [len(values), values.mean(), values.std(ddof=1), *quantiles]
        assert actual == pytest.approx(expected, rel=1e-12)


def test_value_counts_are_ranked_across_range_partitions(spark, many_ranges):
    rng = random.Random(9)
    labels = [f"label {rng.randrange(150)}" for _ in range(600)]
    df = create_dataframe(
        spark, [(label,) for label in [*labels, None]], "label string"
    )
    ranked = sorted(Counter(labels).items(), key=lambda item: (-item[1], item[0]))
    result = profiling.value_counts(df, {"label": None})
    assert collect_sorted_rows(result, "place", "value", "occurrences", "share") == [
        (rank, label, count, count / 600)
        for rank, (label, count) in enumerate(ranked, start=1)
    ]
