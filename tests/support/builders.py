"""Builders for small test inputs. All shops, customers and orders are synthetic."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schema import FIELDS, RAW_SCHEMA, TITLES

_TIMESTAMP_TYPE = pa.timestamp("us")
TABLE_SCHEMAS = {
    "raw_order_lines": pa.schema(
        {"upload_id": pa.int64(), "record_no": pa.int64(), "landed_at": _TIMESTAMP_TYPE}
        | dict.fromkeys(FIELDS, pa.string())
    ),
    "csv_files": pa.schema(
        {
            "upload_id": pa.int64(),
            "object_key": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
    "uploads": pa.schema(
        {
            "upload_id": pa.int64(),
            "object_key": pa.string(),
            "run_id": pa.string(),
            "run_started_at": _TIMESTAMP_TYPE,
            "landed_at": _TIMESTAMP_TYPE,
            "size_bytes": pa.int64(),
        }
    ),
    "run_polls": pa.schema(
        {
            "poll_id": pa.int64(),
            "run_id": pa.string(),
            "polled_at": _TIMESTAMP_TYPE,
            "state": pa.string(),
        }
    ),
}
TABLE_SCHEMAS.update(
    rush_uploads=TABLE_SCHEMAS["uploads"], rush_polls=TABLE_SCHEMAS["run_polls"]
)

_VALID_VALUES = (
    "1",
    "SO-1",
    "01-09-2023",
    "1/13/2023",
    "Regular",
    "CU-1",
    "Ada Vale",
    "Trade",
    "Norland",
    "Eastby",
    "Fenmark",
    "00420",
    "Coast",
    "P-1",
    "Workshop",
    "Clamps",
    "Bar clamp",
    "100",
    "2",
    "0.1",
    "20",
)


def line(**overrides):
    """Return the 21 raw fields of a valid order line, with any overrides applied."""
    return dict(zip(FIELDS, _VALID_VALUES, strict=True)) | overrides


def make_raw_rows(lines, upload_id=1, landed_at=datetime(2023, 2, 1)):
    """Add upload metadata to each order line. Metadata already set on a line takes precedence."""
    metadata = {"upload_id": upload_id, "landed_at": landed_at}
    return [
        metadata | {"record_no": record_no} | fields
        for record_no, fields in enumerate(lines, start=1)
    ]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[name])


def make_raw_df(spark, lines, **metadata):
    arrow_table = make_arrow_table("raw_order_lines", make_raw_rows(lines, **metadata))
    return spark.createDataFrame(arrow_table, RAW_SCHEMA)


def make_csv_bytes(records, encoding="latin-1", **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode(encoding)


def make_upload_bytes(lines, headers=TITLES, **options):
    """Serialize order lines to CSV, looking up each column's values by its lowercased header."""
    records = [[fields.get(header.lower()) for header in headers] for fields in lines]
    return make_csv_bytes(
        [[header.replace("_", " ") for header in headers], *records], **options
    )


def write_uploads(upload_dir: Path, files):
    for name, content in files.items():
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / name).write_bytes(content)
    return str(upload_dir)


def write_data_folder(data_dir: Path, **tables):
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
