"""Test that each CLI command dispatches to its job with the given options."""

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    make_arrow_table,
    line,
    make_raw_rows,
    make_upload_bytes,
    write_data_folder,
    write_uploads,
)
from tillroll.catalog import discover_queries
from tillroll.cli.main import main
from tillroll.plans.corrections import current_lines_table
from tillroll.plans.dashboard import REPORTS
from tillroll.sources.sinks import read_export
from tillroll.streaming.curation import curated_table

LINES = [line(city="Köln"), line(row_id="2", city="Köln", order_date="2023-01-09")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing a raw lines table."""
    (tmp_path / "raw").mkdir()
    pq.write_table(
        make_arrow_table("raw_order_lines", make_raw_rows(LINES)),
        tmp_path / "raw/1.parquet",
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_curate_uploads_with_options_and_run_log(spark, run, tmp_path, capsys):
    write_uploads(
        tmp_path / "uploads",
        {"1_a.csv": make_upload_bytes(LINES, encoding="utf-8-sig")},
    )
    options = "--encoding UTF-8 --iso-dates --run-log @log --run-id nightly"
    run(f"curate-uploads @uploads @csv --single-file --no-multiline {options}")
    run(f"curate-valid-uploads @uploads @valid {options}")
    run("status @log nightly")
    assert (
        read_export(spark, f"{tmp_path}/csv").select("city").collect()
        == [("Köln",)] * 2
    )
    assert (
        spark.read.parquet(f"{tmp_path}/valid/curated").filter("city = 'Köln'").count()
        == 2
    )
    assert capsys.readouterr().out.count("SUCCEEDED") == 6


def test_validation_errors_exit_with_message(run, tmp_path, capsys):
    write_uploads(tmp_path / "uploads", {"1_a.csv": b"Sales\n1"})
    for command, message in {
        "curate-uploads @uploads @csv": "lacks the columns",
        "curate-lines @raw @raw": "must not hold each other",
    }.items():
        with pytest.raises(SystemExit, match="1"):
            run(command)
        assert message in capsys.readouterr().err


def test_curate_export_publish_and_star_schema_commands(spark, run, tmp_path):
    run("curate-lines @raw @curated --quartiles approximate --iqr-factor 3")
    run("export @curated @csv")
    run("publish @curated @published --table published_lines")
    assert read_export(spark, f"{tmp_path}/csv").count() == 1
    assert spark.table("published_lines").count() == 1
    assert spark.table("published_lines_by_category").collect() == [("Workshop", 1, 1)]
    run("star-schema @curated @star")
    assert spark.read.parquet(f"{tmp_path}/star/facts").count() == 1


def test_rebuild_recover_merge_and_withdraw_commands(spark, run, tmp_path):
    run("rebuild @raw @rebuilt")
    run("export @rebuilt @csv")
    run("quarantine @raw @split")
    run("recover @split/quarantine @retry --iso-dates --formatted-numbers")
    run("merge @raw @store --batch-id monday")
    assert len(read_export(spark, f"{tmp_path}/csv").collect()) == 1
    assert spark.read.parquet(f"{tmp_path}/retry/recovered").first().row_id == "2"
    assert (
        current_lines_table(spark, f"{tmp_path}/store/current").read().first().row_id
        == "1"
    )
    run("withdraw @store 1 7")
    assert (
        current_lines_table(spark, f"{tmp_path}/store/current").read().collect() == []
    )


def test_streaming_with_stored_fences(spark, run, tmp_path):
    run("store-fences @raw @fences")
    run("stream curate @raw @live --fences @fences --batch-bytes 1000000")
    assert curated_table(spark, f"{tmp_path}/live").read().count() == 1


def test_query_command_prints_or_writes_result(spark, run, tmp_path, capsys):
    (tmp_path / "data").mkdir()
    write_data_folder(tmp_path / "data", raw_order_lines=make_raw_rows(LINES))
    run("query date_parse_failures @data")
    run("query parse_measures @data --output @result")
    assert "9999-99-99" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_dashboard_is_built_from_curated_table(spark, run, tmp_path):
    variants = [
        line(row_id="3"),
        line(row_id="4", category="WORKSHOP ", product_id="P-2"),
    ]
    variants += [
        line(order_id="SO-2", category="Yard", product_id=sku) for sku in ("P-1", "P-2")
    ]
    pq.write_table(
        make_arrow_table("raw_order_lines", make_raw_rows(variants)),
        tmp_path / "raw/2.parquet",
    )

    def get_category_counts():
        rows = pq.read_table(tmp_path / "tables/monthly_trend").to_pylist()
        return {row["category"]: row["line_count"] for row in rows}

    run("curate-lines @raw @curated")
    run("dashboard @curated @tables")
    assert all(pq.read_table(tmp_path / "tables" / name).num_rows for name in REPORTS)
    assert get_category_counts() == {"Workshop": 2, "WORKSHOP ": 1, "Yard": 2}
    run("dashboard @curated @tables --only monthly_trend --standard-labels")
    assert get_category_counts() == {"Workshop": 3, "Yard": 2}


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.splitlines())
