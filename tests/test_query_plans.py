"""Test physical plan properties that matter at scale but go unnoticed on small inputs."""

import re

import pytest

from tillroll.catalog import discover_queries
from tillroll.operators.cleaning import get_accepted_lines, judge, get_rejected_lines
from tillroll.operators.curation import curate_with_fences
from tillroll.operators.duplicates import deduplicate_lines
from tillroll.operators.fences import Fence
from tillroll.schema import CLIPPED_MEASURES
from tillroll.sources.tables import read_raw_lines

# The JVM always interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000
FENCES = dict.fromkeys(CLIPPED_MEASURES, Fence(9, 3.0, 7.0, -3.0, 13.0))


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def raw(spark, data_dir):
    return read_raw_lines(spark, data_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_dir, plan_of):
    return lambda name: plan_of(discover_queries()[name](spark, data_dir))


@pytest.mark.parametrize("name", ["parse_measures", "parse_mixed_dates"])
def test_parsing_prunes_columns_and_does_not_shuffle(query_plan, name):
    plan = query_plan(name)
    assert "Exchange" not in plan
    assert "product_name" not in plan


@pytest.mark.parametrize("name", ["drop_duplicate_lines", "clean_order_lines"])
def test_deduplication_uses_partial_aggregation_before_single_shuffle(query_plan, name):
    _, before_shuffle = query_plan(name).split("Exchange")
    assert "partial_" in before_shuffle


def test_unused_columns_are_shuffled_only_as_a_hash(raw, plan_of):
    plan = plan_of(deduplicate_lines(raw, keep=["sales"]))
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffle_keys.split(",")) == 2


def test_quarantine_filters_rejected_lines_before_shuffle(raw, plan_of):
    _, before_shuffle = plan_of(get_rejected_lines(raw)).split("Exchange")
    assert "Filter" in before_shuffle


def test_clipping_and_features_use_no_shuffle_join_or_python_udf(raw, plan_of):
    plan = plan_of(curate_with_fences(get_accepted_lines(judge(raw)), FENCES))
    assert not re.search("Exchange|Join|Python", plan)


def test_product_rankings_use_partial_window_group_limit(query_plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", query_plan("top_and_bottom_products")
    )
