"""Market basket analysis of products and categories, used to target cross-sell offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from runrate.functions import money
from runrate.functions.dates import months_from
from runrate.sources.scratch import materialize


def first_category_purchases(revenue: DataFrame) -> DataFrame:
    """Return the month in which each client first bought each category, as ``adopted``."""
    return (
        revenue.dropna(subset=["month_date", "product_cat_desc"])
        .groupBy("client_id", "product_cat_desc")
        .agg(F.min("month_date").alias("adopted"))
    )


def category_paths(revenue: DataFrame) -> DataFrame:
    """Compute conversion from each entry category to later ones, and average months to convert."""
    # Each client has one row per category, so the catalogue size bounds the window and the list.
    by_client = Window.partitionBy("client_id")
    category = col("product_cat_desc")
    months_to_add = col("waited")
    paths = (
        first_category_purchases(revenue)
        .withColumn("waited", months_from(F.min("adopted").over(by_client), "adopted"))
        .withColumn(
            "entries", collect_list(when(months_to_add == 0, category)).over(by_client)
        )
        .withColumn("entry_category", explode("entries"))
    )
    # The path from an entry category to itself counts all clients who started in that category.
    entry_count = when(col("added_category") == col("entry_category"), col("clients"))
    clients = col("clients")
    entry_clients = col("entry_clients")
    return (
        paths.filter((months_to_add > 0) | (category == col("entry_category")))
        .groupBy("entry_category", category.alias("added_category"))
        .agg(count("*").alias("clients"), F.sum(months_to_add).alias("waited"))
        .withColumn(
            "entry_clients",
            F.max(entry_count).over(Window.partitionBy("entry_category")),
        )
        .filter(months_to_add > 0)
        .select(
            "entry_category",
            "added_category",
            clients,
            entry_clients,
            money.percent(clients, entry_clients).alias("conversion_pct"),
            money.ratio(months_to_add, clients).alias("avg_months_to_add"),
        )
    )


def _count_co_purchases(baskets: DataFrame, tile_size: int) -> DataFrame:
    """Count the ``baskets`` that contain each pair of products from different categories.

    Baskets larger than ``tile_size`` are hashed into buckets. Each pair of buckets forms a tile
    that is shuffled separately, so no task handles a large basket's full quadratic expansion.
    Smaller baskets form a single tile.
    """
    num_buckets = ceil(col("width") / tile_size)
    bucket = col("own_slice")
    other_bucket = col("other_slice")
    item = struct("product", "category")
    tiles = (
        baskets.withColumn("own_slice", pmod(xxhash64("product"), num_buckets))
        .withColumn("other_slice", explode(sequence(lit(0), num_buckets - 1)))
        .withColumns(
            {"low": least(bucket, other_bucket), "high": greatest(bucket, other_bucket)}
        )
        .groupBy("client_id", "low", "high")
        .agg(
            collect_list(when(bucket <= other_bucket, item)).alias("low_items"),
            collect_list(when(bucket >= other_bucket, item)).alias("high_items"),
        )
    )
    first = col("first.product")
    second = col("second.product")
    return (
        tiles.withColumn("first", explode("low_items"))
        .withColumn("second", explode("high_items"))
        .filter((col("low") < col("high")) | (first < second))
        .filter(col("first.category") != col("second.category"))
        .groupBy(
            least(first, second).alias("product_a"),
            greatest(first, second).alias("product_b"),
        )
        .agg(count("*").alias("baskets"))
    )


def product_pairs(
    lines: DataFrame, min_clients: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return cross-category product pairs bought by at least ``min_clients`` clients.

    A qualifying pair must appear in a basket other than the ``min_clients - 1`` largest. The
    largest baskets, typically wholesalers who buy most of the catalogue, are never exploded into
    pairs and only add to the counts of pairs found in other baskets. All counts are exact.
    """
    purchases = materialize(
        lines.dropna(subset=["product_cat_desc"])
        .select(
            "client_id",
            col("product_id").cast("bigint").alias("product"),
            col("product_cat_desc").alias("category"),
        )
        .distinct()
        # Each client has one row per listed product, so the catalogue size bounds the window.
        .withColumn("width", count("*").over(Window.partitionBy("client_id")))
    )
    clients = purchases.select("client_id", "width").distinct()
    largest_baskets = clients.orderBy(desc("width"), "client_id").limit(min_clients - 1)
    is_largest = col("client_id").isin(
        [row.client_id for row in largest_baskets.collect()]
    )

    buyers = purchases.groupBy("product").agg(
        count("*").alias("clients"),
        collect_list(when(is_largest, col("client_id"))).alias("widest"),
    )
    pair_count = col("baskets") + size(array_intersect("widest_a", "widest_b"))
    expected_count = (
        col("clients_a") / clients.agg(count("*")).scalar() * col("clients_b")
    )
    return (
        _count_co_purchases(
            purchases.filter(~is_largest & (col("width") > 1)), tile_size
        )
        .join(buyers.toDF("product_a", "clients_a", "widest_a"), "product_a")
        .join(buyers.toDF("product_b", "clients_b", "widest_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            pair_count.alias("clients_both"),
            "clients_a",
            "clients_b",
        )
        .filter(col("clients_both") >= min_clients)
        .withColumn("lift", col("clients_both") / expected_count)
    )
