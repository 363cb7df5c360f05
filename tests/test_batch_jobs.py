"""Test batch job output, logging, input validation and rerun behaviour."""

import gzip
import logging
from datetime import datetime

import pytest

from tests.support.builders import line, make_raw_df, make_upload_bytes, write_uploads
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.common.filesystem import OverlapError
from tillroll.operators.cleaning import ISO_DATE_PARSERS, clean_lines
from tillroll.operators.curation import CurationConfig, run_curation
from tillroll.plans.corrections import apply_corrections, current_lines_table
from tillroll.plans.curate_lines import curate_table
from tillroll.plans.curate_uploads import curate_folder
from tillroll.plans.publish import query_latest_year_bands, publish_table
from tillroll.plans.quarantine import recover_lines, split_lines
from tillroll.plans.rebuild import rebuild_table
from tillroll.plans.run_log import read_run_log, record_run
from tillroll.plans.stored_fences import read_fences, store_fences
from tillroll.plans.validated_uploads import curate_valid_files
from tillroll.schema import FEATURE_TITLES, REQUIRED_TITLES, TITLES, SchemaError
from tillroll.sources.sinks import read_export, write_export

# Synthetic upload with a BOM, Latin-1 text, quoting, a duplicate and every kind of invalid record.
MESSY_UPLOAD = (
    b"\xef\xbb\xbfProduct Name,Order Date,Ship Date,Sales ($),Quantity,Discount,Profit\r\n"
    b'" Caf\xe9 ""XL"", red\nlarge ",01-09-2023,1/13/2023,100,2,0,10\r\n'
    b"NA,3/31/2023,03-31-2023,200,3,0.2,-20\r\n"
    b"NA,3/31/2023,03-31-2023,200,3,0.2,-20\r\n"
    b"Saw,12/31/2023,1/2/2024,300,4,0.5,30,surplus\r\n"
    b"Bench,2/28/2024,3/1/2024,9000,5,0.1,40\r\n"
    b"Short,2/28/2024\r\n"
    b'Junk,2/28/2024,3/1/2024,"$1,234",5,0.1,40\r\n'
    b"ISO,2024-02-28,3/1/2024,1,5,0.1,40\r\n"
    b"Early,2/28/2024,2/27/2024,1,5,0.1,40"
)
EXPORTED_RECORDS = [
    '"Café ""XL"", red\nlarge",2023-01-09,2023-01-13,100.0,2,0.0,10.0,'
    "2023,1,1,Monday,4,10.0,Medium,false,None,50.0,5.0\n",
    ",2023-03-31,2023-03-31,200.0,3,0.2,-20.0,"
    "2023,3,1,Friday,0,-10.0,Medium,true,Low,66.67,-6.67\n",
    "Saw,2023-12-31,2024-01-02,300.0,4,0.5,30.0,"
    "2023,12,4,Sunday,2,10.0,Medium,false,High,75.0,7.5\n",
    "Bench,2024-02-28,2024-03-01,600.0,5,0.1,40.0,"
    "2024,2,1,Wednesday,2,6.67,High,false,Low,120.0,8.0\n",
]


def make_sales_lines(*amounts, **overrides):
    return [line(sales=str(amount), **overrides) for amount in amounts]


def test_curate_folder_end_to_end(spark, tmp_path, caplog):
    uploads = write_uploads(
        tmp_path / "uploads", {"1_a.csv": MESSY_UPLOAD, "2_b/c": MESSY_UPLOAD}
    )
    output = write_uploads(
        tmp_path / "out", {"part-old.csv": b"old", "_temporary/0/part": b"half"}
    )
    with caplog.at_level(logging.INFO, "tillroll"):
        curate_folder(spark, uploads, output, single_file=True)

    (export_file,) = (tmp_path / "out").rglob("part*")
    header, _, body = export_file.read_text(encoding="utf-8").partition("\n")
    base_header = "Product_Name,Order_Date,Ship_Date,Sales,Quantity,Discount,Profit"
    assert header == ",".join([base_header, *FEATURE_TITLES])
    assert body == "".join(sorted(EXPORTED_RECORDS, key=body.find))
    for message in (
        "duplicate: 18 rows in, 10 removed, 8 out",
        "ship_before_order: 5 rows in, 1 removed, 4 out",
        "unreadable order_date: 1",
        "fences of sales: -200.0 to 600.0, 1 values clipped",
        "curated 4 rows of 18 columns",
        "quantity:int",
        "summary of sales: count 4, mean 300.0",
        "lines with revenue_band 'Medium': 3",
        "no category distribution",
        "'profit_per_unit_nulls': 0",
    ):
        assert message in caplog.text


@pytest.mark.parametrize(
    ("titles", "complaint"),
    [
        (
            ["sales", *REQUIRED_TITLES[1:]],
            r"lacks the columns \['Sales'\]; it has \['sales', ",
        ),
        (
            [*REQUIRED_TITLES, "ship-date"],
            r"\['Ship_Date', 'ship_date'\] are empty or collide",
        ),
        ([*REQUIRED_TITLES, "---"], r"\[''\] are empty or collide"),
    ],
)
def test_invalid_header_fails_job_before_writing(spark, tmp_path, titles, complaint):
    bad_csv = make_upload_bytes([line()], titles)
    files = {
        "1_a.csv": make_upload_bytes([line()] * 9),
        "2_b.csv": bad_csv,
        "3_c.csv": bad_csv,
    }
    output = write_uploads(tmp_path / "out", {"earlier.csv": b"kept"})
    with pytest.raises(SchemaError, match=complaint):
        curate_folder(spark, write_uploads(tmp_path / "uploads", files), output)
    assert [path.read_bytes() for path in (tmp_path / "out").iterdir()] == [b"kept"]


def test_extra_columns_pass_through_and_uploaded_features_are_recomputed(
    spark, tmp_path
):
    headers = ("Order_Year", "2023", "Value", *REQUIRED_TITLES)
    fields = line(order_year="stale", value="kept") | {"2023": "n/a"}
    uploads = write_uploads(
        tmp_path / "uploads", {"1_a.csv": make_upload_bytes([fields], headers)}
    )
    curate_folder(
        spark, uploads, f"{tmp_path}/out", CurationConfig(exact_quartiles=True)
    )
    exported_df = spark.read.csv(f"{tmp_path}/out", header=True)
    assert exported_df.columns == [*headers, *FEATURE_TITLES[1:]]
    assert exported_df.first()[:3] == ("2023", None, "kept")


@pytest.mark.parametrize("output", ["uploads", "uploads/out", ".", "other/../uploads/"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    uploads = write_uploads(tmp_path / "uploads", {"1_a.csv": MESSY_UPLOAD})
    with pytest.raises(OverlapError):
        curate_folder(spark, uploads, f"{tmp_path}/{output}")


def test_curate_valid_files_rejects_invalid_files_and_preserves_extras(spark, tmp_path):
    lines = make_sales_lines(1, 2, 3, channel="web")
    files = {
        "1_usual.csv": make_upload_bytes(lines),
        "2_reordered.csv": make_upload_bytes(lines, TITLES[::-1]),
        "3_extended.csv": make_upload_bytes(lines[:1], ("Channel", *TITLES)),
        "4_partial.csv": make_upload_bytes(
            make_sales_lines(9), ("Sales", "Profit", "Order_Date")
        ),
        "5_empty.csv": b"",
    }
    uploads = write_uploads(tmp_path / "uploads", files)
    curate_valid_files(spark, uploads, f"{tmp_path}/out", fixed_schema=True)
    curated_df = spark.read.parquet(f"{tmp_path}/out/curated").select("sales", "extras")
    assert curated_df.orderBy(curated_df.columns).collect() == [
        (1, None),
        (1, "Channel=web"),
        (2, None),
        (3, None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused_files")
    assert sorted(
        rejected_df.select("file_name", "found_columns", "missing_columns").collect()
    ) == [
        ("empty.csv", "", ",".join(REQUIRED_TITLES)),
        ("partial.csv", "Sales,Profit,Order_Date", "Quantity,Discount,Ship_Date"),
    ]


def test_extra_columns_are_added_to_output_schema(spark, tmp_path):
    lines = [
        line(a="1|b=2"),
        line(a="1", b="2"),
        line(a="NA", is_loss="stale", extras='"{'),
    ]
    files = {
        "1_upper.csv": make_upload_bytes(
            lines, ("A", *TITLES, "B", "Is_Loss", "Extras")
        ),
        "2_lower.csv": make_upload_bytes(lines[:2], ("b", "a", *TITLES, "2024")),
        "3_refused.csv": make_upload_bytes(lines, ("Unseen", "Sales")),
    }
    curate_valid_files(
        spark, write_uploads(tmp_path / "uploads", files), f"{tmp_path}/out"
    )
    curated_df = spark.read.parquet(f"{tmp_path}/out/curated")
    assert curated_df.columns[32:] == ["2024", "a", "b", "extras"]
    assert curated_df.orderBy("a").select("a", "b", "is_loss", "extras").collect() == [
        (None, None, False, '"{'),
        ("1", "2", False, None),
        ("1|b=2", None, False, None),
    ]


def test_corrupt_gzip_files_are_fully_rejected_and_fail_only_curate_folder(
    spark, tmp_path
):
    compressed = gzip.compress(make_upload_bytes(make_sales_lines(*range(900))))
    # The last three files are deliberately corrupted for the test.
    files = {
        "1_a.csv.gz": gzip.compress(make_upload_bytes(make_sales_lines(1, 2, 2))),
        "2_b.csv": make_upload_bytes(make_sales_lines(2, 3)),
        "3_empty.csv.gz": gzip.compress(b""),
        "4_cut.csv.gz": compressed[:-20],
        "5_checksum.csv.gz": compressed[:-8] + bytes(8),
        "6_plain.csv.GZ": make_upload_bytes(make_sales_lines(4)),
    }
    uploads = write_uploads(tmp_path / "uploads", files)
    curate_valid_files(spark, uploads, f"{tmp_path}/out", contributions=True)
    contributions = sorted(
        spark.read.parquet(f"{tmp_path}/out/contributions").collect()
    )
    assert [row[1:-1] for row in contributions] == [
        (True, "ok", 3, 2, 3),
        (False, "ok", 2, 1, 3),
        (True, "missing_columns", 0, 0, 0),
        *[(True, "unreadable", 0, 0, 0)] * 3,
    ]
    assert spark.read.parquet(f"{tmp_path}/out/refused_files").count() == 4
    with pytest.raises(SchemaError, match="3 compressed files are damaged"):
        curate_folder(spark, uploads, f"{tmp_path}/csv")


def test_export_writes_header_per_file_and_overwrites_previous_output(spark, tmp_path):
    curated_df = run_curation(
        make_raw_df(spark, make_sales_lines(*range(30)))
    ).curated()
    write_export(curated_df.repartition(3), str(tmp_path))
    headers = [part.read_text().partition("\n")[0] for part in tmp_path.glob("part*")]
    assert headers == [",".join(TITLES + FEATURE_TITLES)] * 3
    subset_df = curated_df.filter("sales < 5")
    write_export(subset_df, str(tmp_path), single_file=True)
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path))), collect_rows(subset_df)
    )


def test_every_line_is_accepted_recovered_or_quarantined(spark, tmp_path):
    dates = {
        "good": "1/9/2023",
        "iso": "2023-01-09",
        "late": "2023-02-01",
        "junk": "soon",
    }
    raw_df = make_raw_df(
        spark, [line(row_id=name, order_date=text) for name, text in dates.items()] * 2
    )
    assert split_lines(raw_df, f"{tmp_path}/run").count() == 3
    quarantine_path = f"{tmp_path}/run/quarantine"
    recovered_df = recover_lines(
        spark, quarantine_path, f"{tmp_path}/retry", ISO_DATE_PARSERS
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/retry/quarantine").select(
        "row_id", "reject_reason"
    )
    assert spark.read.parquet(f"{tmp_path}/run/accepted").select(
        "row_id"
    ).collect() == [("good",)]
    assert recovered_df.select("row_id", "record_no").collect() == [("iso", 2)]
    assert dict(rejected_df.collect()) == {
        "late": "ship_before_order",
        "junk": "bad_date",
    }
    with pytest.raises(OverlapError):
        recover_lines(spark, quarantine_path, f"{tmp_path}/run", ISO_DATE_PARSERS)


def test_run_log_tracks_status_of_each_run(spark, tmp_path):
    log_path = f"{tmp_path}/log"

    def get_status_counts():
        return sorted(
            read_run_log(spark, log_path).groupBy("run_id", "status").count().collect()
        )

    def run_logged_job(run_id, raw_df):
        def job():
            assert (run_id, "RUNNING", 1) in get_status_counts()
            return curate_table(raw_df, f"{tmp_path}/curated")

        record_run(spark, log_path, run_id, job)

    raw_df = make_raw_df(spark, [line()])
    run_logged_job("007", raw_df)
    with pytest.raises(SchemaError):
        run_logged_job("a/b", raw_df.drop("sales"))
    assert get_status_counts() == [("007", "SUCCEEDED", 6), ("a/b", "FAILED", 1)]
    assert (
        "lacks the columns"
        in read_run_log(spark, log_path).filter("status = 'FAILED'").first().error
    )
    run_logged_job("a/b", raw_df)
    assert get_status_counts() == [("007", "SUCCEEDED", 6), ("a/b", "SUCCEEDED", 6)]
    assert spark.read.parquet(f"{tmp_path}/curated").count() == 1


def test_rebuild_reports_restated_lines(spark, tmp_path):
    lines = make_sales_lines(1, 2, 3, 100)
    initial_df = make_raw_df(spark, lines)
    extended_df = make_raw_df(spark, lines + make_sales_lines(50, 60))
    assert rebuild_table(initial_df, str(tmp_path)).collect() == [
        (2023, 0, 4, 0, 0, 12)
    ]
    assert rebuild_table(extended_df, str(tmp_path)).collect() == [
        (2023, 4, 6, 1, 12, 216)
    ]


def test_rebuild_does_not_overwrite_table_from_another_job(spark, tmp_path):
    curate_table(make_raw_df(spark, make_sales_lines(1)), str(tmp_path))
    with pytest.raises(SchemaError, match="line_key"):
        rebuild_table(make_raw_df(spark, make_sales_lines(2, 3)), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_stored_fences_round_trip(spark, tmp_path):
    fences_df = store_fences(
        make_raw_df(spark, make_sales_lines(*range(1, 9), 100)), f"{tmp_path}/all"
    )
    assert read_fences(spark, f"{tmp_path}/all")["sales"] == (9, 3, 7, -3, 13)
    fences_df.filter("measure != 'profit'").write.parquet(f"{tmp_path}/some")
    with pytest.raises(ValueError, match="exactly one row"):
        read_fences(spark, f"{tmp_path}/some")


@pytest.mark.parametrize("years", [(2021, 2022, 2023, 2021), (2023, 2021, 2023, 2022)])
def test_corrections_are_idempotent_and_independent_of_batch_order(
    spark, tmp_path, years
):
    sales_by_year = {2021: "10", 2022: "20", 2023: "junk"}
    for year in years:
        lines = [
            line(sales=sales_by_year[year]),
            line(row_id=str(year)),
            line(order_id="NA"),
        ]
        batch_df = clean_lines(
            make_raw_df(spark, lines, landed_at=datetime(year, 6, 1))
        )
        apply_corrections(batch_df, str(tmp_path), year)
    current_df = current_lines_table(spark, str(tmp_path)).read()
    assert sorted(current_df.select("row_id", "sales", "version_count").collect()) == [
        ("1", 20, 2),
        ("2021", 100, 1),
        ("2022", 100, 1),
        ("2023", 100, 1),
    ]


def test_publish_overwrites_table_and_report_prunes_year_partitions(
    spark, tmp_path, capsys
):
    lines = [line(order_date=f"1/1/{year}") for year in (2021, 2022, 2023)]
    curated_df = run_curation(make_raw_df(spark, lines)).curated()
    publish_table(curated_df, str(tmp_path), "shop_lines")
    publish_table(curated_df.filter("order_year < 2023"), str(tmp_path), "shop_lines")
    assert dict(spark.table("shop_lines").dtypes) == dict(curated_df.dtypes)
    report_df = query_latest_year_bands(spark, "shop_lines")
    assert report_df.collect() == [(2022, 1, "Workshop", "Medium", 1, 0, 100, 20)]
    report_df.explain("formatted")
    assert (
        "= 2022)]"
        in capsys.readouterr().out.partition("PartitionFilters")[2].partition("\n")[0]
    )
