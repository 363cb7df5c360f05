"""Test that streaming results match batch results despite restarts and out-of-order input."""

import gzip
import os
import random
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    make_arrow_table,
    line,
    make_raw_rows,
    write_data_folder,
)
from tests.support.messy import generate_messy_tables
from tillroll.datasets import filter_landed_before
from tillroll.plans.stored_fences import read_fences, store_fences
from tillroll.sources.tables import read_raw_lines, stream_raw_lines
from tillroll.streaming.reject_counts import reject_counts_table, start_reject_counts
from tillroll.streaming.repeats import (
    read_late_lines,
    read_deduplicated_lines,
    start_deduplication,
)

TABLES = generate_messy_tables(seed=21)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("history"), **TABLES)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "uploads").mkdir()
    return tmp_path / "uploads"


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/out"


def write_backfill_file(input_dir, table_name, rows):
    """Simulate a backfill by writing a file with an mtime one month before the previous file's."""
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), input_dir / f".{file_index}")
    backdate(input_dir / f".{file_index}", months=file_index)
    (input_dir / f".{file_index}").rename(input_dir / f"{file_index}.parquet")


def backdate(path, months):
    os.utime(path, (time.time() - months * timedelta(days=31).total_seconds(),) * 2)


@pytest.fixture(scope="module")
def fences(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fences"))
    store_fences(
        filter_landed_before(read_raw_lines(spark, data_dir), "2024-01-01"), path
    )
    return read_fences(spark, path)


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, inbox, output):
    query = start_reject_counts(
        stream_raw_lines(spark, str(inbox)), output, interval="1 second"
    )
    try:
        for expected_count in (1, 2):
            write_backfill_file(inbox, "raw_order_lines", make_raw_rows([line()]))
            query.processAllAvailable()
            assert (
                reject_counts_table(spark, output).read().first().line_count
                == expected_count
            )
    finally:
        query.stop()


def test_duplicates_are_dropped_until_state_expires_after_one_day(spark, inbox, output):
    def process_upload(offset_hours, lines):
        landed_at = datetime(2023, 3, 11, 12) + timedelta(hours=offset_hours)
        write_backfill_file(
            inbox, "raw_order_lines", make_raw_rows(lines, offset_hours, landed_at)
        )
        query = start_deduplication(stream_raw_lines(spark, str(inbox)), output)
        query.awaitTermination()
        return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]

    process_upload(0, [line()] * 500)
    process_upload(23, [line(), line(row_id="2")])
    assert process_upload(100, [line(row_id="3")]) == [1, 1]
    process_upload(101, [line()])
    deduplicated_df = read_deduplicated_lines(spark, output).select(
        "upload_id", "row_id"
    )
    assert sorted(deduplicated_df.collect()) == [
        (0, "1"),
        (23, "2"),
        (100, "3"),
        (101, "1"),
    ]

    assert read_late_lines(spark, output).collect() == []
    process_upload(50, [line(row_id="late")])
    assert read_late_lines(spark, output).select("upload_id", "row_id").collect() == [
        (50, "late")
    ]
    assert read_deduplicated_lines(spark, output).count() == 4
