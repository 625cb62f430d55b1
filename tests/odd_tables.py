"""Small test tables of synthetic, deliberately corrupted edge-case rows."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tidyload.plans.feeds import SALES_SPEC, SALES_HEADER

_EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "$",
    "-",
    "N/A",
    "1.2.3",
    "5-",
    "$-5",
    "-$0",
    "$.5",
    "5.",
    "1e3",
    "(5)",
]
_EDGE_CASE_AMOUNTS += [
    "($0)",
    "1,5",
    "1.234,50 €",
    "$1,234.50",
    "12,34,567",
    "Rs. 5",
    "５",
    "$5\n",
    "NaN",
]
_EDGE_CASE_AMOUNTS += ["7--"]
_EDGE_CASE_DATES = [
    None,
    "",
    "Date",
    " 2024-03-01",
    "2024-3-1",
    "2024-03-01\n",
    "2024-03-01T09:00",
]
_EDGE_CASE_DATES += ["20240301", "01/03/2024", "2023-02-29"]
_EDGE_CASE_DATES += ["0000-01-01", "1000-01-01", "1970-01-01", "9999-12-31"]

# Maps each column to (typical values, edge-case values).
_VALUES_BY_COLUMN = {
    "store_id": (
        ["AB1", "AB1", "AB1", "CD2", "EF3"],
        [None, "", "  ", " AB1 ", "ab1", "\tAB1", "AB1 ", "#AB1", "NULL"]
        + ["﻿AB1", "😀", "￮"],
    ),
    "store_location": (
        ["Port Ash", "Port Ash", "Elm"],
        [None, "", "#?", " Port   Ash( ", "PORT ASH", "Prt Ash", "Prt As"]
        + ["A", "B", "A - B", "a\tb"]
        + [
            "İzmir",
            'say "hi", twice',
            '"',
            "back\\",
            "two\r\nlines",
            "n" * 700,
            "n" * 699 + "m",
        ],
    ),
    "product_category": (
        ["Toys", "Toys", "Tea"],
        [None, "", " Toys ", "toys", "Décor", "a,b", '""'],
    ),
    "product_id": (
        ["00000042", "00000042", "00000042", "12345678"],
        [
            None,
            "",
            "n/a",
            "42",
            "0000042",
            "00000043",
            "0000-0042X",
            "４２",
            "1\n2",
            "7",
            "9" * 32,
        ],
    ),
    "mrp": (
        ["$5", "$5", "$5", "5.00", "$6"],
        [*_EDGE_CASE_AMOUNTS, "$500", "$20", "$1.25", "$50000"],
    ),
    "cp": (["$3"], _EDGE_CASE_AMOUNTS),
    "discount": (["$0", "$1"], _EDGE_CASE_AMOUNTS),
    "sp": (["$5", "$4"], _EDGE_CASE_AMOUNTS),
    "sale_date": (
        ["2024-02-26", "2024-02-29", "2024-03-01", "2024-03-09"],
        _EDGE_CASE_DATES,
    ),
}

_HEADERS = [
    ",".join(SALES_HEADER),
    "\ufeff" + ",".join(f'"{name}"' for name in SALES_HEADER),
    ",".join(f" {name.title()} " for name in SALES_HEADER),
    "Date,Product Id,store-id,store_id,till",
    "ſtore_id," + ",".join(SALES_HEADER[1:]),
    ",".join(SALES_HEADER) + ",",
    "no,keys,here",
]
_MALFORMED_LINES = [
    "",
    " \t ",
    ",",
    ",,,,,,,,",
    'AB1,"cut off',
    'rest",Toys,7',
    'AB1,a"b,Toys,7',
]
_MALFORMED_LINES += [
    "#,x,y,1",
    "AB1,a\\,b,7",
    'AB1,"",Toys,"7",1,2,3,4,5,6,7',
    "AB1,two\nlines,Toys,7",
]
_MALFORMED_LINES += [_HEADERS[0]]

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FEED_SCHEMA = dict.fromkeys(SALES_SPEC.raw_names, _TEXT)
SCHEMAS = {
    "raw_transactions": _FEED_SCHEMA,
    "daily_transactions": {"arrival_id": _ID, "arrived_at": _TIME, **_FEED_SCHEMA},
    "uploads": {
        "upload_id": _ID,
        "object_key": _TEXT,
        "uploaded_at": _TIME,
        "sender": _TEXT,
    },
    "upload_lines": {"upload_id": _ID, "line_no": _ID, "line_text": _TEXT},
    "price_updates": {
        "update_id": _ID,
        "received_at": _TIME,
        **dict.fromkeys(
            ["product_id", "product_category", "mrp", "cp", "valid_from"], _TEXT
        ),
        "withdrawn": pa.bool_(),
    },
    "store_directory": dict.fromkeys(
        ["store_id", "store_location", "opened_on", "closed_on"], _TEXT
    ),
    "reviewed_transactions": {"review_id": _ID, **_FEED_SCHEMA, "is_wrong": pa.int32()},
}

_STORES = [
    ("AB1", "Pört  Ash!", "01/01/2020", "26/02/2024"),
    (" AB1", "Pört Ash", "01/01/2020", "26/02/2024"),
    ("AB1", "Жель 2", "01/03/2024", "31/12/9999"),
    ("AB1", None, "01/03/2024", "01/03/2024"),
    ("CD2", "", "09/03/2024", "26/02/2024"),
    ("ab1", "--", "soon", "31/02/2024"),
    ("NULL", "Elm", "1/3/2024", "29/02/2024"),
    ("ZZ9", "Elm", None, None),
    ("", "Elm", None, None),
    (None, None, None, None),
]


def write_tables(output_dir, **rows_by_table):
    """Write all seven tables to a directory as Parquet. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed):
    """Generate rows for every table, using low-cardinality values to force ties and duplicates."""
    rng = random.Random(seed)

    def random_value(name, dirty_rate=0.15):
        return rng.choice(_VALUES_BY_COLUMN[name][rng.random() < dirty_rate])

    def random_sale(dirty_rate=0.15):
        return tuple(random_value(name, dirty_rate) for name in SALES_SPEC.raw_names)

    def random_timestamp(n_steps):
        return datetime(2024, 3, 8) + timedelta(minutes=15 * rng.randrange(n_steps))

    def random_ids(n):
        return rng.sample(range(-5, 10 * n), n)

    def random_csv_line():
        if rng.random() < 0.25:
            return rng.choice(_MALFORMED_LINES)
        return ",".join(_quote_csv_field(text or "") for text in random_sale())

    export_rows = [random_sale() for _ in range(900)] + [(None,) * 9, SALES_HEADER] * 2
    feed_rows = [
        (
            n,
            random_timestamp(300),
            *rng.choice([random_sale(), rng.choice(export_rows)]),
        )
        for n in random_ids(400)
    ]
    feed_rows += [
        (5000 + offset, datetime(2024, 3, 20), *random_sale(dirty_rate=0))
        for offset in range(19)
    ]
    feed_rows += [(6000, datetime(2024, 3, 20, 23, 59, 59, 999999), *[None] * 9)]

    def random_csv_file():
        return [
            rng.choice(_HEADERS),
            *[random_csv_line() for _ in range(rng.randrange(12))],
        ]

    files = [random_csv_file() for _ in range(14)]
    files += [
        ["", "\t", *files[0]],
        files[1][::-1],
        [],
        [" "],
        files[2] * 2,
        *files[:5],
        files[0],
    ]
    upload_ids = random_ids(len(files))
    uploads = [
        (n, f"in/[{rng.randrange(5)}] a.csv", random_timestamp(3), None)
        for n in upload_ids
    ]
    lines = [
        (upload_id, line_no, text)
        for upload_id, file in zip(upload_ids, files)
        for line_no, text in zip(sorted(rng.sample(range(1, 99), len(file))), file)
    ]

    def random_price_update(update_id):
        received_at = random_timestamp(6)
        names = ("product_id", "product_category", "mrp", "cp", "sale_date")
        values = [random_value(name, dirty_rate=0.3) for name in names]
        return (update_id, received_at, *values, rng.choice([None, False, True]))

    updates = [random_price_update(update_id) for update_id in random_ids(150)]
    return {
        "raw_transactions": export_rows,
        "daily_transactions": feed_rows,
        "uploads": uploads[:3] + uploads[4:],
        "upload_lines": rng.sample(lines, len(lines)),
        "price_updates": updates + updates[:20],
        "store_directory": _STORES,
        "reviewed_transactions": [
            (n, *random_sale(), rng.choice([0, 1, 2, None])) for n in random_ids(60)
        ],
    }


def _quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text
