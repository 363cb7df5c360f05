"""Test that jobs limit full-row shuffles, compress output and keep tasks small (synthetic data)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support import volume
from tests.support.builders import line, make_raw_rows, make_raw_df, write_data_folder
from tillroll.catalog import discover_queries
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.curation import run_curation
from tillroll.operators.duplicates import COPY_COUNT, deduplicate_keep_first
from tillroll.plans.corrections import apply_corrections, current_lines_table
from tillroll.plans.rebuild import rebuild_table
from tillroll.plans.withdrawals import RevocableStore
from tillroll.schema import FIELDS


@pytest.fixture
def data_dir(tmp_path):
    lines = [line(), line(), line(row_id="2"), line(sales="abc")]
    return write_data_folder(tmp_path, raw_order_lines=make_raw_rows(lines))


@pytest.fixture
def run(spark, data_dir):
    return lambda query_name: discover_queries()[query_name](spark, data_dir)


def test_withdrawal_shuffles_only_reassigned_lines(spark, tmp_path):
    raw_df = make_raw_df(
        spark, [line(), line(upload_id=2), line(row_id="2", upload_id=3)]
    )
    store = RevocableStore(spark, str(tmp_path))
    with volume.written_plans() as merge_plans:
        store.merge("all", raw_df)
    with volume.written_plans() as withdraw_plans:
        store.withdraw(raw_df.filter("upload_id = 1"))
    assert len(volume.find_shuffles_with_column("product_name", *merge_plans)) == 1
    assert "REBALANCE" not in "".join(
        volume.find_shuffles_with_column("product_name", *withdraw_plans)
    )
    stored_df = store.lines.read().select("upload_id", "withdrawn_upload_id")
    assert sorted(stored_df.collect()) == [(2, 1), (3, None)]


def test_reading_current_lines_shuffles_only_superseded_versions(spark, tmp_path):
    for batch_id, lines in enumerate([[line(), line(row_id="2")], [line(sales="7")]]):
        clean_df = clean_lines(make_raw_df(spark, lines, upload_id=batch_id))
        apply_corrections(clean_df, str(tmp_path), batch_id)
    current_df = current_lines_table(spark, str(tmp_path)).read()
    assert (
        "BroadcastHashJoin LeftSemi"
        in volume.get_physical_plan(current_df).partition("- Exchange")[2]
    )
    versions_df = current_df.select("row_id", "sales", "version_count")
    assert sorted(versions_df.collect()) == [("1", 7, 2), ("2", 100, 1)]


def test_fact_table_drops_place_columns_before_customer_join(run, cluster_like):
    with volume.written_plans() as plans:
        run("publish_star_schema")
    assert len(volume.find_shuffles_with_column("city", plans[-1])) == 1


def test_outlier_removal_stages_lines_with_zstd_compression(run):
    assert volume.get_compression_codecs(run("remove_outlier_lines")) == {"ZSTD"}


def test_field_profile_shuffles_value_counts_instead_of_full_rows(run):
    assert (
        volume.find_shuffles_with_column(
            "product_name", volume.get_physical_plan(run("raw_field_profile"))
        )
        == []
    )


def test_quarantine_uses_zstd_compression(run):
    assert volume.get_compression_codecs(run("quarantine_rejected_lines")) == {"ZSTD"}


def test_deduplication_shuffles_each_line_as_one_lossless_string(spark):
    # Deliberately include delimiters and invalid UTF-8 (substituted for "bad" below).
    values = [None, "", "a", "\x1f", "a\x1f", "\x1fa", "\x00", "é😀", "�", "bad"]
    lines = [
        line(city=city, state=state, profit="") for city in values for state in values
    ]
    raw_df = make_raw_df(spark, lines * 2)
    raw_df = raw_df.withColumn("city", expr("if(city = 'bad', string(X'FF'), city)"))
    deduplicated_df = deduplicate_keep_first(raw_df)
    assert (
        volume.find_shuffles_with_column(
            "product_name", volume.get_physical_plan(deduplicated_df)
        )
        == []
    )
    expected_df = raw_df.groupBy(*FIELDS).agg(F.min("record_no").alias("record_no"))
    compare_cols = [*map(F.hex, FIELDS), "record_no"]
    actual = (
        deduplicated_df.select(*compare_cols, COPY_COUNT).sort("record_no").collect()
    )
    assert (
        actual == expected_df.select(*compare_cols, lit(2)).sort("record_no").collect()
    )


def test_rebuild_compares_only_lines_with_extreme_values(spark, tmp_path):
    def rebuild(amounts):
        lines = [line(sales=str(n), profit=str(n), quantity=str(n)) for n in amounts]
        return rebuild_table(make_raw_df(spark, lines), str(tmp_path))

    # The IQR fences widen from [-7, 17] to [-19.5, 40.5].
    amounts = [-100, *range(1, 9), 20, 100]
    rebuild(amounts)
    with volume.written_plans() as plans:
        diff_df = rebuild([*amounts, 9, 10, 18, 19])
    assert diff_df.select("rows_before", "rows_after", "rows_restated").collect() == [
        (11, 15, 3)
    ]
    assert any("< 17.0" in plan and "< 40.5" in plan for plan in plans)


def test_curation_uses_small_splits_and_compresses_validation_results(spark, run):
    with volume.tiny_splits(spark) as get_split_size:
        assert (run("curate_order_lines").count(), get_split_size()) == (2, "4096")
    assert volume.get_compression_codecs(
        run_curation(make_raw_df(spark, [line()])).judged
    ) == {"ZSTD"}


def test_large_table_gets_more_partitions_without_increasing_split_size(spark, run):
    with volume.tiny_splits(spark) as get_split_size:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        deduplicated_df = run("drop_duplicate_lines")
        assert ", 8), ENSURE_REQUIREMENTS" in volume.get_physical_plan(deduplicated_df)
        assert (deduplicated_df.count(), get_split_size()) == (3, "2k")


def test_export_uses_small_splits(spark, run):
    with volume.tiny_splits(spark) as get_split_size:
        assert (len(run("export_dashboard_csv").collect()), get_split_size()) == (
            2,
            "4096",
        )


def test_publish_uses_small_splits(spark, run):
    with volume.tiny_splits(spark) as get_split_size:
        assert (run("publish_sql_table").first().line_count, get_split_size()) == (
            2,
            "4096",
        )


def test_step_metrics_count_every_row_and_use_small_splits(spark, run):
    with volume.tiny_splits(spark) as get_split_size:
        first_step = min(run("run_step_metrics").collect())
        assert (first_step, get_split_size()) == ((1, "duplicate", 4, 1, 3, 0), "4096")
