"""Test running aggregates, connected components and curation against plain Python results."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from tests.support.builders import line, make_raw_df
from tillroll.common.frames import create_small_df
from tillroll.operators.components import connected_components
from tillroll.operators.curation import CurationConfig, curate_with_fences, run_curation
from tillroll.operators.running import (
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tillroll.schema import REQUIRED_FIELDS, SchemaError


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_accumulate_across_partitions(spark, cluster_like, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{position % 50}"]),
            position,
            rng.randint(-9, 9),
            low,
        )
        for position in range(1000)
        for low in [rng.choice([None] * 20 + [rng.random()])]
    ]
    result_df = with_running_aggregates(
        create_small_df(spark, rows, "key string, place int, amount int, low double"),
        keys,
        [desc("place")],
        number=running_count(),
        total=running_sum(col("amount")),
        least=running_min(col("low")),
    )
    expected = set()
    for key in {row[0] for row in rows} if keys else [None]:
        group = [row for row in reversed(rows) if not keys or row[0] == key]
        for count, total in enumerate(accumulate(row[2] for row in group), start=1):
            minimum = min(
                (row[3] for row in group[:count] if row[3] is not None), default=None
            )
            expected.add((*group[count - 1], count, total, minimum))
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_balance_skewed_keys_across_partitions(spark, keys):
    df = spark.range(24_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    numbered_df = with_running_aggregates(df, keys, ["id"], number=running_count())
    by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy("task")
    sizes = [
        size for _, size in by_partition.agg(count_if(col("number") > 0)).collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.5 * 3000


def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, cluster_like
):
    chain = random.Random(2).sample(range(-100, 400), 500)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (9001, 9001),
    ] * 2
    expected = dict.fromkeys(chain, (-100, 500)) | {9000: (9000, 1), 9001: (9001, 1)}
    expected |= dict.fromkeys([2000, *range(1000, 1300)], (1000, 301))
    result_df = connected_components(
        create_small_df(spark, [(node,) for node in expected], "node bigint"),
        create_small_df(spark, edges, "a bigint, b bigint"),
    )
    assert sorted(result_df.collect()) == sorted(
        (node, *component) for node, component in expected.items()
    )


def test_removed_lines_are_counted_under_first_failed_rule(spark):
    lines = [line(sales=str(amount)) for amount in (1, 2, 3, 4, 5, 6, 100)]
    lines += [line(sales="7", city="NA"), line(sales="7", city="null"), line(sales="1")]
    lines += [
        line(sales="abc", profit="NA", order_date="?"),
        line(sales="abc", order_date="?"),
    ]
    lines += [line(order_date="?", ship_date=None), line(ship_date="2023-01-13")]
    lines += [line(ship_date="1/8/2023", sales="9000")]
    result = run_curation(make_raw_df(spark, lines))
    assert [tuple(step) for step in result.tally.steps()] == [
        (1, "duplicate", 15, 1, 14, 0),
        (2, "null_measure", 14, 1, 13, 0),
        (3, "bad_measure", 13, 1, 12, 0),
        (4, "bad_date", 12, 2, 10, 0),
        (5, "ship_before_order", 10, 1, 9, 0),
        (6, "clip", 9, 0, 9, 1),
    ]
    assert result.tally.unreadable_dates == {"order_date": 1, "ship_date": 2}
    assert sorted(row.sales for row in result.curated().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        13,
    ]


def test_features_use_the_clipped_and_truncated_quantity(spark):
    quantities = enumerate(["2", "2", "3", "5", "14"])
    result = run_curation(
        make_raw_df(spark, [line(row_id=str(i), quantity=q) for i, q in quantities])
    )
    clipped_row = result.curated().filter("row_id = '4'").first()
    assert result.fences["quantity"].upper_fence == 9.5
    assert (clipped_row.quantity, clipped_row.revenue_per_unit) == (9, 11.11)
    assert (
        curate_with_fences(result.curated(), result.fences).collect()
        == result.curated().collect()
    )


def test_config_controls_date_parsing_and_fences(spark):
    lines = [
        line(sales=str(amount), ship_date="2023-01-13")
        for amount in (*range(1, 9), 100)
    ]
    result = run_curation(
        make_raw_df(spark, lines), CurationConfig(False, iqr_factor=3, iso_dates=True)
    )
    assert result.curated().agg(F.max("sales")).first() == (19,)


def test_only_missing_required_columns_raise_schema_error(spark):
    raw_df = make_raw_df(spark, [line()])
    assert run_curation(raw_df.select(*REQUIRED_FIELDS)).curated().count() == 1
    with pytest.raises(SchemaError, match=r"\['profit', 'ship_date'\].*'order_id'"):
        run_curation(raw_df.drop("profit", "ship_date"))
