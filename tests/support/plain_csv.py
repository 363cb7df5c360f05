"""Reference implementations of the upload queries, parsing each file with Python's ``csv``."""

import csv
import io
import re
from collections import defaultdict

from tillroll.schema import FIELDS, REQUIRED_TITLES


class ReferenceCsvFile:
    def __init__(self, upload_id, landed_at, content, object_key):
        self.upload_id = upload_id
        self.landed_at = landed_at
        self.content = content
        text = io.StringIO(content.decode("latin-1"), newline="")
        self.titles, *self.records = [
            record for record in csv.reader(text) if record
        ] or [[]]
        self.names = [
            "_".join(re.findall("[A-Za-z0-9]+", header.replace("\xef\xbb\xbf", "")))
            for header in self.titles
        ]
        self.lowered = [name.lower() for name in self.names]
        self.missing = [
            header for header in REQUIRED_TITLES if header not in self.names
        ]
        names_valid = "" not in self.names and len(set(self.lowered)) == len(self.names)
        self.status = (
            "missing_columns" if self.missing else "ok" if names_valid else "bad_names"
        )

    def encoding(self):
        if self.content.startswith(b"\xef\xbb\xbf"):
            return "utf8_bom"
        if self.content.isascii():
            return "ascii"
        is_utf8 = self.content.decode("utf-8", "ignore").encode() == self.content
        return "utf8" if is_utf8 else "latin1"


def _fields(file, values):
    return {"upload_id": file.upload_id} | {
        name: values.get(name) or None for name in FIELDS
    }


def scan_csv_uploads(files):
    return [
        _fields(file, dict(zip(FIELDS, record)))
        for file in files
        for record in file.records
    ]


def union_uploads_by_name(files):
    def pack_extras(file, record):
        pairs = sorted(zip(file.names, record))
        return (
            "|".join(f"{k}={v}" for k, v in pairs if v and k.lower() not in FIELDS)
            or None
        )

    return [
        _fields(file, dict(zip(file.lowered, record)))
        | {"extras": pack_extras(file, record)}
        for file in files
        if file.status == "ok"
        for record in file.records
    ]


def normalise_headers(files):
    return [
        {
            "upload_id": file.upload_id,
            "column_no": column_no,
            "raw_name": raw_name,
            "clean_name": clean_name,
            "collides": file.lowered.count(clean_name.lower()) > 1,
        }
        for file in files
        for column_no, (raw_name, clean_name) in enumerate(
            zip(file.titles, file.names), start=1
        )
    ]


def validate_required_columns(files):
    return [
        {
            "upload_id": file.upload_id,
            "status": file.status,
            "found_columns": ",".join(file.names),
            "missing_columns": ",".join(file.missing),
            "has_category": "Category" in file.names,
        }
        for file in files
    ]


def header_layout_drift(files):
    files_by_layout = defaultdict(list)
    for file in files:
        files_by_layout[",".join(file.names)].append(file)
    return [
        {
            "layout": layout,
            "file_count": len(layout_files),
            "record_count": sum(len(file.records) for file in layout_files),
            "first_landed_at": min(file.landed_at for file in layout_files),
            "last_landed_at": max(file.landed_at for file in layout_files),
            "misplaced_columns": 21
            - sum(a == b for a, b in zip(layout_files[0].lowered, FIELDS)),
        }
        for layout, layout_files in files_by_layout.items()
    ]


def csv_file_audit(files):
    return [
        {
            "upload_id": file.upload_id,
            "encoding": file.encoding(),
            "header_fields": len(file.titles),
            "record_count": len(file.records),
            "short_records": sum(
                len(record) < len(file.titles) for record in file.records
            ),
            "long_records": sum(
                len(record) > len(file.titles) for record in file.records
            ),
            "multiline_records": sum(
                "\n" in "".join(record) for record in file.records
            ),
        }
        for file in files
    ]
