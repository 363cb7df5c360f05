"""Market basket analysis: product co-occurrence, confidence and lift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillroll.common.scratch import materialise
from tillroll.common.session import get_shuffle_partitions
from tillroll.datasets import load_clean

# Target products per block. Pairing by block spreads a large order across tasks to limit skew.
BLOCK_PRODUCTS = 256


def product_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift.

    A qualifying pair must occur outside the ``min_orders - 1`` largest orders. Those orders are
    therefore excluded from pair generation and only used to complete the candidate pairs' counts.
    """
    items = materialise(
        lines.select("order_id", "product_id").dropna().distinct(), "items"
    )
    order_counts = items.groupBy("product_id").agg(count("*").alias("orders"))
    frequent_products = materialise(
        order_counts.filter(col("orders") >= min_orders), "frequent-products"
    )
    frequent_items = materialise(
        items.join(frequent_products, "product_id", "semi"), "usable-items"
    )
    order_sizes = materialise(
        frequent_items.groupBy("order_id").count().filter("count > 1"), "order-sizes"
    )

    largest_orders = materialise(
        order_sizes.orderBy(desc("count"), "order_id").limit(min_orders - 1), "largest"
    )
    largest_by_product = frequent_items.join(
        largest_orders, "order_id", "semi"
    ).groupBy("product_id")
    largest_by_product = largest_by_product.agg(
        collect_list("order_id").alias("largest")
    )
    products = frequent_products.join(largest_by_product, "product_id", "left")

    pairs = _count_pairs(
        frequent_items.join(
            order_sizes.join(largest_orders, "order_id", "anti"), "order_id"
        )
    )
    for side in "ab":
        product_stats = products.toDF(
            f"product_{side}", f"orders_{side}", f"largest_{side}"
        )
        pairs = pairs.join(product_stats, f"product_{side}")
    large_order_count = array_size(array_intersect("largest_a", "largest_b"))
    pair_orders = col("count") + zeroifnull(large_order_count)
    confidence_ab = pair_orders / col("orders_a")
    confidence_ba = pair_orders / col("orders_b")
    total_orders = items.select("order_id").distinct().count()
    return pairs.filter(pair_orders >= min_orders).select(
        *(
            "product_a",
            "product_b",
            pair_orders.alias("pair_orders"),
            "orders_a",
            "orders_b",
        ),
        confidence_ab.alias("confidence_a_to_b"),
        confidence_ba.alias("confidence_b_to_a"),
        (confidence_ab * total_orders / col("orders_b")).alias("lift"),
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count orders per product pair. The input's ``count`` column is the products per order."""
    block_id = pmod(xxhash64("product_id"), ceil(col("count") / BLOCK_PRODUCTS))
    block_items = materialise(
        items.select("order_id", block_id.alias("block"), "product_id"), "placed-items"
    )
    blocks = block_items.groupBy("order_id", "block").agg(collect_list("product_id"))
    left, right = (
        blocks.toDF("order_id", f"block_{side}", f"products_{side}") for side in "ab"
    )
    # Fix the partition count, because each small block pair explodes into many product pairs.
    num_partitions = get_shuffle_partitions(items.sparkSession)
    block_pairs = left.join(right, "order_id").repartition(
        num_partitions, "order_id", "block_a", "block_b"
    )
    left_exploded = block_pairs.select(
        explode("products_a").alias("product_a"), "products_b"
    )
    pairs = left_exploded.select("product_a", explode("products_b").alias("product_b"))
    return (
        pairs.filter("product_a < product_b").groupBy("product_a", "product_b").count()
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Report products frequently ordered together, for bundles and recommendations."""
    return product_pairs(
        load_clean(spark, data_dir, "order_id", "product_id"), min_orders
    )
