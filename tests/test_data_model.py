"""Test the star schema and product pairs on synthetic data."""

import random
from collections import Counter
from datetime import date
from itertools import combinations
from string import ascii_lowercase

import pytest

from tests.support.builders import line, make_raw_df
from tillroll.common.frames import create_small_df
from tillroll.operators.curation import run_curation
from tillroll.plans.star_schema import write_star_schema
from tillroll.reports.baskets import product_pairs


def test_star_schema_has_complete_calendar_and_overwrites_previous_output(
    spark, tmp_path
):
    def read_table(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    for lines in (
        [line(customer_id="old", order_date="1/1/2020")],
        [line(), line(row_id="2")],
    ):
        write_star_schema(
            run_curation(make_raw_df(spark, lines)).curated(), str(tmp_path)
        )
    days = sorted(read_table("calendar").collect())
    assert (len(days), days[1]) == (5, (date(2023, 1, 10), 2023, 1, 1, "Tuesday"))
    assert [
        read_table(name).count() for name in ("facts", "customers", "products")
    ] == [2, 1, 1]
    assert {"ship_mode", "is_loss", "place_key"} <= set(read_table("facts").columns)
    assert set(read_table("facts").columns) & set(read_table("places").columns) == {
        "place_key"
    }


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_pair_counts_are_exact_across_product_blocks(
    spark, cluster_like, monkeypatch, min_orders
):
    monkeypatch.setattr("tillroll.reports.baskets.BLOCK_PRODUCTS", 4)
    rng = random.Random(min_orders)
    baskets = [
        sorted(rng.sample(ascii_lowercase, size)) for size in (22, 20, 9, 3, 2, 1)
    ]
    rows = [
        (str(index), product)
        for index, basket in enumerate(baskets)
        for product in basket
    ]
    df = create_small_df(
        spark, rows * 2 + [(None, "a")], "order_id string, product_id string"
    )
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = {
        row[:2]: row.pair_orders for row in product_pairs(df, min_orders).collect()
    }
    assert actual == {
        pair: count for pair, count in expected.items() if count >= min_orders
    }


def test_single_large_order_does_not_cause_pair_explosion(spark):
    large_order_df = spark.range(200_000).selectExpr(
        "'huge' AS order_id", "string(id) AS product_id"
    )
    small_orders_df = spark.range(200_000).selectExpr("string(id div 2)", "string(id)")
    assert product_pairs(large_order_df.union(small_orders_df)).count() == 100_000
