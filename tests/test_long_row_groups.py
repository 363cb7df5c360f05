"""Test that large Parquet row groups are split across tasks, using synthetic data."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import volume
from tests.support.builders import (
    make_arrow_table,
    line,
    make_raw_rows,
    write_data_folder,
)
from tillroll.catalog import discover_queries
from tillroll.sources.tables import read_lines

SLICE_LINES = 10


@pytest.fixture(autouse=True)
def short_slices(spark, monkeypatch):
    monkeypatch.setattr(
        "tillroll.sources.tables.SLICE_LINES", SLICE_LINES, raising=False
    )
    with volume.tiny_splits(spark):
        yield


@pytest.fixture
def run_in_slices(spark, tmp_path):
    """Return a query runner over one row group: 19 valid lines and 1 invalid, each duplicated."""
    lines = [*make_numbered_lines(19), line(sales="abc")]
    rows = make_raw_rows(lines) + make_raw_rows(
        lines, upload_id=2, landed_at=datetime(2023, 1, 20)
    )
    data_dir = write_data_folder(tmp_path, raw_order_lines=rows)

    def run_query(query_name):
        with volume.grouping_task_sizes() as partition_sizes:
            result = discover_queries()[query_name](spark, data_dir).collect()
        assert max(partition_sizes) == SLICE_LINES
        return result

    return run_query


def make_numbered_lines(count):
    return [line(row_id=str(row_id)) for row_id in range(count)]


def write_lines(path, count, **options):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("raw_order_lines", make_raw_rows(make_numbered_lines(count))),
        path,
        **options
    )


def test_sliced_read_matches_native_read_for_any_row_group_layout(spark, tmp_path):
    write_lines(tmp_path / "shop=1/short.parquet", 3)
    write_lines(tmp_path / "shop=1/long.parquet", 37)
    write_lines(tmp_path / "shop=2/several_long.parquet", 70, row_group_size=23)
    write_lines(tmp_path / "shop=2/many_short.parquet", 30, row_group_size=2)
    write_lines(tmp_path / "shop=3/empty.parquet", 0)
    native_df = spark.read.parquet(str(tmp_path))
    sliced_df = read_lines(spark, str(tmp_path))
    assert volume.max_partition_rows(sliced_df) <= SLICE_LINES
    assert (sliced_df.schema, sliced_df.count()) == (native_df.schema, 140)
    for condition in ("true", "record_no > 25", "shop = 2"):
        actual, expected = (
            Counter(df.filter(condition).collect()) for df in (sliced_df, native_df)
        )
        assert actual == expected


def test_small_row_groups_are_scanned_once(spark, tmp_path):
    write_lines(tmp_path / "lines.parquet", SLICE_LINES)
    assert "Union" not in volume.get_physical_plan(read_lines(spark, str(tmp_path)))


def test_very_large_row_group_uses_larger_slices_without_losing_rows(spark, tmp_path):
    write_lines(tmp_path / "lines.parquet", 800)
    sliced_df = read_lines(spark, str(tmp_path))
    assert volume.max_partition_rows(sliced_df) == 50
    assert sorted(row.record_no for row in sliced_df.collect()) == list(range(1, 801))


def test_duplicates_are_counted_across_slices(run_in_slices):
    assert [row.copy_count for row in run_in_slices("drop_duplicate_lines")] == [2] * 20


def test_export_deduplicates_across_slices(run_in_slices):
    exported_rows = run_in_slices("export_dashboard_csv")
    assert sorted(int(row.row_id) for row in exported_rows) == list(range(19))


def test_published_table_aggregates_all_slices(run_in_slices):
    (band,) = run_in_slices("publish_sql_table")
    assert (band.line_count, band.sales, band.profit) == (19, 1900, 380)


def test_step_metrics_count_each_row_once_across_slices(run_in_slices):
    steps = sorted(run_in_slices("run_step_metrics"))
    assert [step.rows_in for step in steps] == [40, 20, 20, 19, 19, 19]


def test_quarantine_keeps_earliest_duplicate_from_last_slice(run_in_slices):
    (rejected,) = run_in_slices("quarantine_rejected_lines")
    assert (rejected.upload_id, rejected.record_no, rejected.reject_reason) == (
        2,
        20,
        "bad_measure",
    )
