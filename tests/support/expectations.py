"""Expected results of every named query for a data directory, computed without Spark.

Each query is validated against its SQL definition, its pure-Python reference implementation, or
the function of the same name in this module, which checks the guarantees of an estimate or model.
"""

import math
import tempfile
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product, starmap
from pathlib import Path

import numpy as np

from tests.support import plain_csv
from tests.support.builders import make_raw_rows, write_data_folder
from tests.support.compare import assert_same_rows, query_duckdb
from tillroll.quality.labels import LABEL_FIELDS
from tillroll.schema import CLIPPED_MEASURES, FEATURES, FIELDS
from tillroll.sql_definitions import load_sql_definition

_NULL_TOKENS = ("NULL", "null", "N/A", "n/a", "NA", "na", "NaN", "nan")


def check_query(name, rows, data_dir):
    if load_sql_definition(name):
        assert_same_rows(rows, query_duckdb(name, data_dir))
    elif hasattr(plain_csv, name):
        assert_same_rows(rows, getattr(plain_csv, name)(load_reference_files(data_dir)))
    else:
        globals()[name](rows, data_dir)


def load_reference_files(data_dir):
    return [
        plain_csv.ReferenceCsvFile(**row) for row in query_duckdb("csv_files", data_dir)
    ]


def _run_sql_on_records(name, records):
    """Run a SQL definition on records parsed from CSV files."""
    with tempfile.TemporaryDirectory() as tmp_dir:
        data_dir = write_data_folder(
            Path(tmp_dir), raw_order_lines=make_raw_rows(records)
        )
        return query_duckdb(name, data_dir)


def _select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


def _group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _match_rows_to_groups(rows, groups, *keys):
    """Each result row with its group, after checking that there is exactly one row per group."""
    assert len(rows) == len(groups)
    assert _group_rows(rows, *keys).keys() == groups.keys()
    return [(row, groups[tuple(row[key] for key in keys)]) for row in rows]


def _values_near_quantile(ascending, quantile):
    """Return the values whose rank error for ``quantile`` is at most 1% of the count, plus one."""
    count = len(ascending)
    min_rank = math.ceil((quantile - 0.01) * count - 1)
    max_rank = math.floor((quantile + 0.01) * count + 1)
    return set(ascending[max(min_rank, 1) - 1 : max_rank])


def _compute_fences(q1, q3):
    is_finite = math.isfinite(q1) and math.isfinite(q3)
    return (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if is_finite else (None, None)


def _check_estimated_fences(row, lines):
    values = sorted(line[row["measure"]] for line in lines)
    assert row["value_count"] == len(values)
    if not values:
        assert [row[name] for name in ("q1", "q3", "lower_fence", "upper_fence")] == [
            None
        ] * 4
        return
    assert row["q1"] in _values_near_quantile(values, 0.25)
    assert row["q3"] in _values_near_quantile(values, 0.75)
    assert row["q1"] <= row["q3"]
    assert (row["lower_fence"], row["upper_fence"]) == _compute_fences(
        row["q1"], row["q3"]
    )


def iqr_fences_approx(rows, data_dir):
    clean = query_duckdb("clean_order_lines", data_dir)
    for row, lines in _match_rows_to_groups(
        rows, {(name,): clean for name in CLIPPED_MEASURES}, "measure"
    ):
        _check_estimated_fences(row, lines)


def fence_drift_by_month(rows, data_dir):
    clean = sorted(
        query_duckdb("clean_order_lines", data_dir), key=lambda line: line["landed_at"]
    )
    months = [line["landed_at"].date().replace(day=1) for line in clean]
    cumulative_groups = {
        (month, measure): clean[: bisect_right(months, month)]
        for month in set(months)
        for measure in CLIPPED_MEASURES
    }
    for row, lines in _match_rows_to_groups(
        rows, cumulative_groups, "month_start", "measure"
    ):
        _check_estimated_fences(row, lines)


def approx_margin_percentiles(rows, data_dir):
    keys = ("sub_category", "discount_band")
    curated = query_duckdb("curate_order_lines", data_dir)
    lines_with_margin = [
        line for line in curated if line["profit_margin_pct"] is not None
    ]
    for row, lines in _match_rows_to_groups(
        rows, _group_rows(lines_with_margin, *keys), *keys
    ):
        margins = sorted(line["profit_margin_pct"] for line in lines)
        percentiles = {
            percent: row[f"p{percent:02d}"] for percent in (5, 25, 50, 75, 95)
        }
        assert row["value_count"] == len(margins)
        assert list(percentiles.values()) == sorted(percentiles.values())
        assert all(
            value in _values_near_quantile(margins, percent / 100)
            for percent, value in percentiles.items()
        )


def approx_active_customers(rows, data_dir):
    keys = ("region", "order_year", "order_month")
    curated = query_duckdb("curate_order_lines", data_dir)
    groups = _group_rows(
        curated + [line | {"order_month": None} for line in curated], *keys
    )
    for row, lines in _match_rows_to_groups(rows, groups, *keys):
        assert row["line_count"] == len(lines)
        for estimate_column, id_column in (
            ("approx_customers", "customer_id"),
            ("approx_orders", "order_id"),
        ):
            exact_count = len({line[id_column] for line in lines} - {None})
            assert abs(row[estimate_column] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def label_variants(rows, data_dir):
    def clean_label(label):
        try:
            return label.encode("latin-1").decode("utf-8").strip(" ")
        except UnicodeError:
            return label.strip(" ")

    clean = query_duckdb("clean_order_lines", data_dir)
    expected = []
    for name in LABEL_FIELDS:
        labels = [line[name] for line in clean if line[name] is not None]
        standard_labels = {}
        for spelling, _ in Counter(sorted(map(clean_label, labels))).most_common():
            standard_labels.setdefault(spelling.lower(), spelling)
        expected += [
            {
                "field_name": name,
                "label": label,
                "standard_label": standard_labels[clean_label(label).lower()],
                "line_count": count,
            }
            for label, count in Counter(labels).items()
        ]
    assert_same_rows(rows, expected)


def rush_stale_overwrites(rows, data_dir):
    uploads, polls = (
        query_duckdb(name, data_dir) for name in ("rush_uploads", "rush_polls")
    )
    with tempfile.TemporaryDirectory() as tmp_dir:
        staging_dir = write_data_folder(Path(tmp_dir), uploads=uploads, run_polls=polls)
        assert_same_rows(rows, query_duckdb("stale_overwrites", staging_dir))


def stream_dedup_within_day(rows, data_dir):
    duplicate_groups = _group_rows(query_duckdb("raw_order_lines", data_dir), *FIELDS)
    for row, duplicates in _match_rows_to_groups(rows, duplicate_groups, *FIELDS):
        timestamps = sorted(duplicate["landed_at"] for duplicate in duplicates)
        window_count, index = 0, 0
        while index < len(timestamps):
            window_count = window_count + 1
            index = bisect_left(timestamps, timestamps[index] + timedelta(days=1))
        assert 1 <= row["passed_count"] <= window_count


def stream_csv_ingest(rows, data_dir):
    validation_results = _run_sql_on_records(
        "judged_rows", plain_csv.union_uploads_by_name(load_reference_files(data_dir))
    )
    valid_rows = [row for row in validation_results if row["reject_reason"] is None]
    assert_same_rows(rows, _select_columns(valid_rows, ["upload_id", *FIELDS]))


def curate_records(records):
    """Curate records that have ``extras``, yielding each curated line with its first source record."""
    # The SQL deduplicates on the 21 fields only, so row_id holds a surrogate key for the full record.
    distinct_records = [
        duplicates[0] for duplicates in _group_rows(records, *FIELDS, "extras").values()
    ]
    keyed_records = [
        record | {"row_id": str(index)} for index, record in enumerate(distinct_records)
    ]
    for line in _run_sql_on_records("curate_order_lines", keyed_records):
        record = distinct_records[int(line["row_id"])]
        yield line | {"row_id": _normalise_null(record["row_id"])}, record


def _normalise_null(text):
    return None if text in _NULL_TOKENS else text


def curate_validated_uploads(rows, data_dir):
    records = plain_csv.union_uploads_by_name(load_reference_files(data_dir))
    assert_same_rows(rows, [line for line, _ in curate_records(records)])


def curate_extra_columns(rows, data_dir):
    files = [file for file in load_reference_files(data_dir) if file.status == "ok"]
    extra_columns = {name for file in files for name in file.lowered} - {
        *FIELDS,
        *FEATURES,
    }
    extras = [
        frozenset(
            pair
            for pair in zip(file.lowered, record)
            if pair[1] and pair[0] not in FIELDS
        )
        for file in files
        for record in file.records
    ]
    records_with_extras = zip(
        plain_csv.union_uploads_by_name(files), extras, strict=True
    )
    records = [record | {"extras": pairs} for record, pairs in records_with_extras]
    sales = defaultdict(list)
    for line, record in curate_records(records):
        for name in extra_columns:
            sales[name, _normalise_null(dict(record["extras"]).get(name))].append(
                line["sales"]
            )
    expected = [
        {
            "column_name": name,
            "column_value": value,
            "line_count": len(amounts),
            "sales": sum(amounts),
        }
        for (name, value), amounts in sales.items()
    ]
    assert_same_rows(rows, expected)


def publish_star_schema(rows, data_dir):
    facts = [
        row
        for row in query_duckdb("curated_by_basis", data_dir)
        if row["basis"] == "all"
    ]
    dimension_attributes = {
        "customer_id": ("customer_name", "segment"),
        "product_id": ("product_name", "category", "sub_category"),
    }
    for natural_key, attributes in dimension_attributes.items():
        for ((member_id,), lines), name in product(
            _group_rows(facts, natural_key).items(), attributes
        ):
            values = sorted(
                line[name] for line in lines if None not in (member_id, line[name])
            )
            mode = Counter(values).most_common(1)[0][0] if values else None
            for line in lines:
                line[name] = mode

    place_columns = ("country", "region", "state", "city", "postal_code")
    keys = {
        "customer_key": ["customer_id"],
        "product_key": ["product_id"],
        "place_key": place_columns,
    }
    compared_columns = [name for name in rows[0] if name not in keys] if rows else []
    assert_same_rows(
        _select_columns(rows, compared_columns),
        _select_columns(facts, compared_columns),
    )
    for surrogate_key, natural_key in keys.items():
        by_surrogate_key = _group_rows(rows, surrogate_key)
        by_natural_key = _group_rows(rows, *natural_key)
        assert (
            len(by_surrogate_key)
            == len(by_natural_key)
            == len(_group_rows(rows, surrogate_key, *natural_key))
        )
        assert (None,) not in by_surrogate_key


def curate_csv_uploads(rows, data_dir):
    clean = _run_sql_on_records(
        "clean_order_lines", plain_csv.scan_csv_uploads(load_reference_files(data_dir))
    )
    for measure in CLIPPED_MEASURES:
        cast = int if measure == "quantity" else float
        values = sorted(line[measure] for line in clean)
        actual_range = [agg(row[measure] for row in rows) for agg in (min, max)]
        candidate_fences = starmap(
            _compute_fences,
            product(
                _values_near_quantile(values, 0.25), _values_near_quantile(values, 0.75)
            ),
        )
        matching_fences = [
            (low, high)
            for low, high in candidate_fences
            if [cast(max(low, values[0])), cast(min(high, values[-1]))] == actual_range
        ]
        assert (
            matching_fences
        ), f"no allowed fences give {measure} the range {actual_range}"
        low, high = matching_fences[0]
        for line in clean:
            line[measure] = cast(min(max(line[measure], low), high))
    assert_same_rows(_select_columns(rows, FIELDS), _select_columns(clean, FIELDS))
    for row in rows:
        assert list(row) == [*FIELDS, *FEATURES]
        assert row["is_loss"] == (row["profit"] < 0)
        if row["quantity"]:
            assert (
                abs(row["revenue_per_unit"] - row["sales"] / row["quantity"]) < 0.00501
            )


def loss_risk_model(rows, data_dir):
    curated = [
        row
        for row in query_duckdb("curated_by_basis", data_dir)
        if row["basis"] == "all"
    ]
    train_labels = [line["is_loss"] for line in curated if line["order_year"] < 2024]
    test_lines = [line for line in curated if line["order_year"] >= 2024]
    compared_columns = ("upload_id", "record_no", "is_loss")
    assert_same_rows(
        _select_columns(rows, compared_columns),
        _select_columns(test_lines, compared_columns),
    )
    probabilities = [row["loss_probability"] for row in rows]
    if len(set(train_labels)) < 2:
        assert set(probabilities) <= {float(train_labels[0]) if train_labels else None}
        return
    assert all(0 <= probability <= 1 for probability in probabilities)
    if len(train_labels) >= 1000:
        test_labels = np.array([row["is_loss"] for row in rows], dtype=float)
        assert np.mean((test_labels - probabilities) ** 2) <= 0.6 * np.mean(
            (test_labels - np.mean(train_labels)) ** 2
        )


def monthly_sales_forecast(rows, data_dir):
    categorised_lines = [
        row
        for row in query_duckdb("curate_order_lines", data_dir)
        if row["sub_category"]
    ]
    train_lines = [line for line in categorised_lines if line["order_year"] < 2024]
    sales = defaultdict(float)
    for line in categorised_lines:
        sales[line["sub_category"], line["order_year"], line["order_month"]] += line[
            "sales"
        ]
    expected = [
        {
            "sub_category": name,
            "month_start": date(2024, month, 1),
            "actual_sales": sales[name, 2024, month],
        }
        for name in {line["sub_category"] for line in train_lines}
        for month in range(1, 13)
    ]
    assert_same_rows(
        _select_columns(rows, ("sub_category", "month_start", "actual_sales")), expected
    )
    assert all(0 <= row["forecast_sales"] < math.inf for row in rows)
    if len(train_lines) >= 10_000:
        forecast_error = baseline_error = 0
        for row in rows:
            monthly_mean = (
                sum(sales[row["sub_category"], 2023, month] for month in range(1, 13))
                / 12
            )
            forecast_error += abs(row["forecast_sales"] - row["actual_sales"])
            baseline_error += abs(monthly_mean - row["actual_sales"])
        assert forecast_error < baseline_error


def customer_segments(rows, data_dir):
    curated = query_duckdb("curate_order_lines", data_dir)
    latest_order_date = max((line["order_date"] for line in curated), default=None)
    expected = [
        {
            "customer_id": customer_id,
            "recency_days": (
                latest_order_date - max(line["order_date"] for line in lines)
            ).days,
            "line_count": len(lines),
            "avg_sales": sum(line["sales"] for line in lines) / len(lines),
            "high_discount_share": sum(line["discount"] > 0.2 for line in lines)
            / len(lines),
        }
        for (customer_id,), lines in _group_rows(curated, "customer_id").items()
        if customer_id is not None
    ]
    feature_columns = ("recency_days", "line_count", "avg_sales", "high_discount_share")
    assert_same_rows(_select_columns(rows, ("customer_id", *feature_columns)), expected)
    segments = np.array([row["segment_no"] for row in rows])
    assert set(segments) <= set(range(5))
    if len(_group_rows(rows, *feature_columns)) < 50:
        return
    points = np.array([[row[name] for name in feature_columns] for row in rows])
    points[:, 1] = np.log(points[:, 1])
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment_no].mean(0) for segment_no in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(1)) >= 0.95
    assert assigned_sq_distances.sum() <= 0.65 * (points**2).sum()
