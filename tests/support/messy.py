"""Generators for edge-case datasets. All data is synthetic and much is deliberately malformed."""

import random
from datetime import datetime, timedelta

from tests.support.builders import (
    make_csv_bytes,
    line,
    make_raw_rows,
    make_upload_bytes,
)
from tillroll.schema import DATES, FIELDS, MEASURES, TITLES

EDGE_CASE_TEXTS = [
    None,
    "",
    "NULL",
    "null",
    "N/A",
    "NA",
    "nan",
    " NA",
    "Null",
    "None",
    " ",
    "\t",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    'end\\"',
    "two\nlines",
    "\n",
    "#first",
    "café",
    "Ã©",
    "a|b=c",
    "x" * 5000,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "NaN",
    "NAN",
    "-NaN",
    "abc",
    "$1,234",
    "12,5",
    "0x10",
    " ",
    ".",
    "e3",
    "1e",
    "1e3",
    "1.5E+2",
    "1d",
    "2F",
    " 12.5 ",
    "\t7\n",
    "+48.",
    ".5",
    "-0",
    "0",
    "Infinity",
    "-inf",
    "+INF",
    "infd",
    "1e999",
    "5000000000",
    "-1.5",
    "0.5",
    "1.005",
    "2.675",
]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "1-9-2023",
    "2023-01-09",
    "2023-01-20",
    "2023-02-30",
    "1/13/23",
    "13/1/2023",
    "2/29/2023",
    "2/29/2024",
    "13-01-2023",
    "05-05-2023",
    "00-00-0000",
    "1-1/2023",
    " 1/13/2023",
    "01-09-2023 ",
    "01-09-2023\n",
    "1/5/2023 10:00",
    "9 Jan 2023",
    "12/31/2019",
]
_NON_LATIN_1_TEXTS = ["注文", "\U0001f4e6", "～", "١٢"]
# 02:30 on this date falls in the daylight saving gap in America/Los_Angeles.
_DST_TRANSITION = datetime(2023, 3, 12, 2, 30)


def generate_random_line(rng: random.Random, texts=EDGE_CASE_TEXTS):
    order_date = datetime(2021, 11, 1) + timedelta(
        days=rng.randrange(0, 1000, 7) + rng.randrange(2)
    )
    ship_date = order_date + timedelta(
        days=rng.choice([-1, 0, 0, 1, 2, 3, 5, 8, 13, 400])
    )
    fields = line(
        row_id=str(rng.randrange(6)),
        order_id=f"SO-{rng.randrange(400)}",
        order_date=f"{order_date:%m-%d-%Y}",
        ship_date=f"{ship_date.month}/{ship_date.day}/{ship_date.year}",
        ship_mode=rng.choice(["Regular", "Express"]),
        customer_id=rng.choice(
            ["WALK-IN", f"CU-{rng.randrange(9)}", f"CU-{rng.randrange(90)}"]
        ),
        customer_name=rng.choice(["Ada Vale", "ADA VALE", "Éda Vale", None]),
        state=rng.choice(["Fenmark", "Highmoor", "Saltings"]),
        region=rng.choice(["Coast", "Lakes", "Lakes ", None]),
        product_id=f"P-{rng.randrange(40)}",
        category=rng.choice(["Workshop", "WORKSHOP", "Stationery", None]),
        sub_category=rng.choice(["Clamps", "Inks", "Rugs, Mats", None]),
        product_name=rng.choice(["Bar clamp", "Bar Clamp", None]),
        sales=rng.choice(["100", "500", f"{rng.lognormvariate(5, 1.5):.4f}"]),
        quantity=str(rng.choice([-2, 1, 1, 2, 2, 3, 4, 5, 40])),
        discount=rng.choice(["0", "0.2", "0.21", "-0.1", "0.5"]),
        profit=rng.choice(["20", f"{rng.gauss(10, 40) * rng.choice([1, 1, 30]):.4f}"]),
    )
    for name in rng.sample(FIELDS, rng.choice([0, 0, 1, 2, 3])):
        edge_cases = (
            EDGE_CASE_NUMBERS
            if name in MEASURES
            else EDGE_CASE_DATES if name in DATES else texts
        )
        fields[name] = rng.choice(edge_cases)
    return fields


def make_day_first_lines():
    days = [datetime(2023, 3, 1) + timedelta(days=offset) for offset in [*range(25), 2]]
    lines = [line(order_date=f"{day:%d-%m-%Y}", ship_date="6/1/2023") for day in days]
    return [
        *lines,
        line(order_date="03-25-2023", ship_date="01-04-2023"),
        line(sales="abc"),
    ]


def generate_messy_raw_lines(rng):
    lines = [
        generate_random_line(rng, EDGE_CASE_TEXTS + _NON_LATIN_1_TEXTS)
        for _ in range(500)
    ]
    lines += [
        line(sales=text, row_id="n") for text in EDGE_CASE_NUMBERS + _NON_LATIN_1_TEXTS
    ]
    lines += [line(order_date=text, row_id="d") for text in EDGE_CASE_DATES]
    lines += [
        line(row_id=text, product_name=text)
        for text in EDGE_CASE_TEXTS + _NON_LATIN_1_TEXTS
    ]
    lines += [
        line(city="NA"),
        line(city="null"),
        dict.fromkeys(FIELDS),
        dict(zip(FIELDS, TITLES)),
    ]
    lines += [line(row_id="z", discount="-0"), line(row_id="z", discount="0.0")]
    lines += [line(city="ab", country="c"), line(city="b", country="ca")]
    lines += rng.choices(lines, k=30) + [line(row_id="hot")] * 200
    timestamps = [
        _DST_TRANSITION,
        datetime(2024, 1, 1),
        datetime(2023, 12, 31, 23, 59, 59, 999999),
    ]
    rows = []
    for upload_id, start in enumerate(range(0, len(lines), 5), start=-3):
        landed_at = rng.choice(timestamps) + timedelta(
            hours=rng.choice([0, 0, 23, 24, 49, 4000])
        )
        rows += make_raw_rows(lines[start : start + 5], upload_id, landed_at)
    rows += make_raw_rows([line(row_id="early")], 999, datetime(1969, 12, 31))
    rows += make_raw_rows(make_day_first_lines(), 1000) + make_raw_rows(
        make_day_first_lines()[:15], 1001
    )
    rows += make_raw_rows(
        [line(sales="1 200", profit="($14.20)", discount="20%")], 1002
    )
    rng.shuffle(rows)
    return rows


def generate_messy_files(rng):
    def generate_lines(count=12):
        return [
            generate_random_line(rng)
            | {"note": rng.choice(EDGE_CASE_TEXTS), "zone": "z"}
            for _ in range(count)
        ]

    header = ",".join(TITLES).encode()
    valid_row = ",".join(line().values()).encode()
    base_csv = make_upload_bytes(generate_lines(40))
    contents = [
        base_csv,
        base_csv,
        base_csv,
        base_csv.replace(b"\r\n", b"\n"),
        b"",
        b"",
        b"\n\r\n",
        header,
        make_upload_bytes(generate_lines(), quoting=1),
        make_upload_bytes(generate_lines(), encoding="utf-8"),
        make_upload_bytes(generate_lines(), encoding="utf-8-sig"),
        make_upload_bytes(generate_lines(), encoding="utf-8-sig", quoting=1),
        make_upload_bytes(generate_lines(), rng.sample(TITLES, len(TITLES))),
        make_upload_bytes(generate_lines(), ("note", *TITLES[2:], "Zone")),
        make_upload_bytes(
            generate_lines(), [column for column in TITLES if column != "Category"]
        ),
        make_upload_bytes(
            generate_lines(),
            [column for column in TITLES if column not in ("Sales", "Ship_Date")],
        ),
        make_upload_bytes(generate_lines(), FIELDS),
        make_upload_bytes(generate_lines(), (*TITLES, "SHIP-DATE")),
        make_upload_bytes(generate_lines(), (*TITLES, "")),
        make_upload_bytes(generate_lines(), ("---", *TITLES)),
        make_upload_bytes([line()], delimiter=";"),
        make_upload_bytes(generate_lines())
        .replace(b"Order Date", b'"Order\nDate"')
        .replace(b"Sales", b"Sales ($)"),
        make_csv_bytes([fields.values() for fields in generate_lines()]),
        b"\r\n\n"
        + header
        + b"\n"
        + valid_row
        + b"\r\n\r\n"
        + valid_row
        + b",,x\n1,2\r\n"
        + b"," * 20,
        header + b'\n""\n,\n5" nail,a""b,\\\n#7,"""","a\n\nb"\n\x85,\x00,\xff\n',
    ]
    return [
        {
            "upload_id": upload_id,
            "object_key": f"uploads/{upload_id}_a.csv",
            "landed_at": _DST_TRANSITION
            + timedelta(seconds=rng.choice([0, 0, -3600.25, 9e6])),
            "content": content,
        }
        for upload_id, content in enumerate(contents, start=-2)
    ]


def generate_messy_uploads(rng):
    object_keys = [
        "uploads/1678588200000_a_b.csv",
        "uploads/5_",
        "uploads/007_x/20%+#é\n.csv",
        "uploads/_a",
        "uploads/12345678901234_a.csv",
        "uploads/9999999999999_uploads/1_b",
        "old/uploads/1_a",
        "",
    ]
    timestamps = [
        None,
        *(_DST_TRANSITION + timedelta(minutes=50.01 * n) for n in range(-9, 9)),
    ]
    return [
        {
            "upload_id": upload_id,
            "object_key": rng.choice(object_keys),
            "run_id": rng.choice([None, *(f"run-{n}" for n in range(40))]),
            "run_started_at": rng.choice(timestamps),
            "landed_at": rng.choice(timestamps),
            "size_bytes": rng.choice([None, 0, 700]),
        }
        for upload_id in range(0, 220, 2)
    ]


def generate_messy_polls(rng):
    states = [
        None,
        "",
        "RUNNING",
        "RUNNING",
        "STOPPING",
        "succeeded",
        "SUCCEEDED",
        "FAILED",
        "TIMEOUT",
    ]
    polls = [
        {
            "poll_id": poll_id,
            "run_id": rng.choice(
                [None, "undefined", *(f"run-{n}" for n in range(5, 50))]
            ),
            "polled_at": _DST_TRANSITION
            + timedelta(seconds=rng.choice([-4000, 0, 10.5, 20, 3e5])),
            "state": rng.choice(states),
        }
        for poll_id in rng.sample(range(1000), 150)
    ]
    return polls + rng.choices(polls, k=30)


def generate_messy_tables(seed=7):
    rng = random.Random(seed)
    return {
        "raw_order_lines": generate_messy_raw_lines(rng),
        "csv_files": generate_messy_files(rng),
        "uploads": generate_messy_uploads(rng),
        "run_polls": generate_messy_polls(rng),
        "rush_uploads": generate_messy_uploads(rng),
        "rush_polls": generate_messy_polls(rng),
    }


def make_infinite_quartile_tables():
    """Build order lines with infinite quartiles, which disable clipping, plus one with null IDs."""
    amounts = [
        ("1", "1"),
        ("0", "0.5"),
        ("7", "5e9"),
        ("inf", "inf"),
        ("Infinity", "inf"),
    ]
    lines = [line(sales=sales, quantity=quantity) for sales, quantity in amounts]
    lines += [line(region="Isles", order_id=None, customer_id=None, product_id=None)]
    return {"raw_order_lines": make_raw_rows(lines, landed_at=datetime(2024, 6, 1))}
