"""Test audits against hand-computed results, using synthetic data quality issues."""

from datetime import date, datetime, timedelta

from tests.support.builders import line, make_raw_df
from tillroll.common.frames import create_small_df
from tillroll.monitoring.arrivals import compute_arrival_completeness
from tillroll.monitoring.runs import flag_stale_overwrites
from tillroll.quality.dates import read_day_first
from tillroll.quality.labels import with_standard_labels
from tillroll.schema import POLL_SCHEMA


def test_day_first_parsing_requires_enough_evidence_per_upload(spark):
    day_first_dates = ["13-01-2023", "14-01-2023", "02-01-2023", "01-01-2023"]
    lines = [line(order_date=text, ship_date="3/1/2023") for text in day_first_dates]
    lines += [line(order_date="15-01-2023", ship_date="3/1/2023", upload_id=2)]
    mixed_dates = [f"{n}-01-2023" for n in range(13, 25)] + [
        f"01-{n}-2023" for n in range(13, 20)
    ]
    lines += [
        line(order_date=text, ship_date="3/2/2023", upload_id=3) for text in mixed_dates
    ]
    reparsed_df = read_day_first(make_raw_df(spark, lines))
    assert dict(reparsed_df.select("order_date", "usual_outcome").collect()) == {
        date(2023, 1, 13): "rejected",
        date(2023, 1, 14): "rejected",
        date(2023, 1, 2): "misdated",
        date(2023, 1, 1): "same",
    }


def test_standard_label_uses_combined_count_of_normalised_spellings(
    spark, cluster_like
):
    cities = ["KÖLN", "KÖLN", "Köln", "KÃ¶ln", "Köln ", "Bonn", None]
    lines_df = create_small_df(spark, list(enumerate(cities)), "place int, city string")
    standardised_df = with_standard_labels(lines_df, ["city"]).orderBy("place")
    assert [row.city for row in standardised_df.collect()] == ["Köln"] * 5 + [
        "Bonn",
        None,
    ]


def test_resent_duplicate_is_not_counted_as_late_arrival(spark):
    arrivals = [("a", 1, 31), ("a", 12, 1), ("b", 2, 7), ("c", 2, 8), ("d", 6, 1)]
    lines = [
        line(row_id=row_id, landed_at=datetime(2023, *day)) for row_id, *day in arrivals
    ]
    completeness_df = compute_arrival_completeness(make_raw_df(spark, lines))
    assert completeness_df.collect() == [
        (date(2023, 1, 1), 4, 0.25, 0.5, 0.75, 0.75, 121, 303)
    ]


def test_completeness_is_null_until_arrival_window_has_elapsed(spark):
    arrivals = [("1/9/2023", 1, 20), ("1/10/2023", 2, 8), ("2/1/2023", 2, 8)]
    lines = [
        line(
            order_date=order_date, ship_date="2/2/2023", landed_at=datetime(2023, *day)
        )
        for order_date, *day in arrivals
    ]
    assert sorted(
        compute_arrival_completeness(make_raw_df(spark, lines)).collect()
    ) == [
        (date(2023, 1, 1), 2, 0.5, 0.5, None, None, None, 7),
        (date(2023, 2, 1), 1, None, None, None, None, None, -21),
    ]


def test_run_is_stale_only_if_later_run_succeeded_first(spark, cluster_like):
    runs = [
        ("slow", 0, 9, "SUCCEEDED"),
        ("broken", 1, 2, "FAILED"),
        ("quick", 3, 5, "SUCCEEDED"),
        ("twin", 3, 7, "SUCCEEDED"),
        ("last", 4, 7, "SUCCEEDED"),
    ]
    base_time = datetime(2023, 5, 1, 12)
    minute = timedelta(minutes=1)
    uploads, polls = [], []
    for index, (run_id, start_offset, end_offset, state) in enumerate(runs):
        uploads.append((index, run_id, base_time + start_offset * minute))
        polls.append((index, run_id, base_time + end_offset * minute, state))
    flagged_df = flag_stale_overwrites(
        create_small_df(spark, polls, POLL_SCHEMA),
        create_small_df(
            spark,
            uploads,
            "upload_id long, run_id string, run_started_at timestamp_ntz",
        ),
    )
    assert sorted(
        flagged_df.select("run_id", "is_stale", "overtaken_by").collect()
    ) == [
        ("last", False, None),
        ("quick", False, None),
        ("slow", True, "quick"),
        ("twin", False, None),
    ]
