"""Small random tables with nulls, ties, duplicates and boundary values. All data is synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import json
import math
import random

from casklake import schemas

DATES = [
    datetime.date(2016, 1, 1) + datetime.timedelta(days)
    for days in (*range(0, 800, 29), 1, 2, 27, 28, 185, 359)
]
COUNTIES = [
    "ASH VALE",
    "Ash Vale",
    "ash vale ",
    "O'VARN",
    "O'Varn",
    "ÉVRY",
    "évry",
    "McQuill",
    "MCQUILL",
    "",
    "North-end",
]
WEATHER_COUNTIES = [
    "Ash Vale",
    "O'varn",
    "Évry",
    "McQuill",
    "North-end",
    "Elsewhere",
    None,
]
LOCATIONS = [
    "POINT (-101.3 45.25)",
    "POINT (-101.3 45.25)",
    "POINT (-101.30 45.250)",
    "POINT (-101.31 45.27)",
    "POINT (-101.36 45.2)",
    "POINT (179.99 -0.01)",
    "POINT (-179.98 0.02)",
    "POINT (10 89.99)",
    "POINT (-160 89.97)",
    "POINT (181 45)",
    "POINT (10 -91)",
    "POINT  (-101.3 45.25)",
    "POINT(-101.3 45.25)",
    "POINT EMPTY",
    "unknown",
    "",
]
CHOICES = {
    "store_name": [
        "Alpha",
        "ALPHA ",
        "Beta, Inc.",
        'The "Gamma"',
        "Délta",
        "",
        *(f"Shop {n}" for n in range(30)),
    ],
    "address": [
        "1 Main St",
        " 1 MAIN ST",
        "x" * 3000,
        "",
        *(f"{n} Oak St" for n in range(30)),
    ],
    "city": ["Ames", "AMES", "Amesh", "Ame s", "Ámes", "Bree", "Brie", "B𝄞ee", " ", ""],
    "zipcode": [50010, 50011, 0],
    "store_location": LOCATIONS,
    "county_number": [1.0, 2.0, 3.0],
    "county": COUNTIES,
    "category": [10.0, 20.0, math.nan, math.inf],
    "category_name": [
        "American Vodkas",
        "American Vodka",
        "AMERICAN VODKAS",
        "Cocktails /RTD",
        "Temporary &  Specialty Packages",
        "Imported Distilled Spirits Specialty",
        "Imported Cordials & Liqueur",
        "Gin",
        "",
    ],
    "vendor_number": [1.0, 2.0, 3.0, 4.0, 5.0],
    "vendor_name": ["Acme", "ACME", "Acne", "Bolt & Sons", "a", "b", "ab", "ba"],
    "description": [
        "Clear Vodka",
        "Clear  Vodka",
        "Dark Rum",
        "Éclair",
        "Zed",
        "zed",
        "y" * 1500 + "a",
        "y" * 1500 + "b",
    ],
    "pack": [6, 12],
    "bottle_volume": [750, 1005, 1750, 2**31 - 1],
    "item_cost_price": ["0.00", "5.00", "99999999.99"],
    "item_retail_price": ["7.50", "7.50", "9.99", "0.00", "99999999.99"],
    "bottles_sold": [1, 1, 2, 3, 12, 0, -1, -12, 2**31 - 1],
    "sales_usd": [
        *["7.50"] * 3,
        "7.51",
        "7.52",
        "15.00",
        "0.00",
        "-7.50",
        "-90.00",
        "12345.67",
        "99999999.99",
    ],
    "volume_sold_litres": ["0.75", "1.00", "1.02", "1.03", "0.00", "-1.01"],
    "volume_sold_gallons": ["0.20", "0.21", "0.22", "-0.20"],
}
EDGE_CASE_NUMBERS = [0.0, -0.0, -3.0, 2.5, 2.0**60, math.inf, math.nan]
BOUNDARY_VALUES = {
    "sales_date": [
        datetime.date(1500, 2, 28),
        datetime.date(1582, 10, 10),
        datetime.date(2400, 12, 31),
    ],
    "store_number": EDGE_CASE_NUMBERS,
    "county_number": EDGE_CASE_NUMBERS,
    "vendor_number": EDGE_CASE_NUMBERS,
    "item_number": EDGE_CASE_NUMBERS,
    "bottles_sold": [-(2**31)],
    "sales_usd": ["-99999999.99"],
    "invoice_number": ["𝄞𝄞𝄞", "𝄞𝄞𝄞𝄞", "    ", "a\nb001"],
    "county": ["two  spaces", "tab\tname", "1ST WARD", "ΑΘΗΝΑ", "null"],
    "description": ["\uff5e", "𝄞", "e\u0301clair", "\x00", "%_\\"],
    "category_name": [" ", "a/b=c", "null"],
    "store_location": [
        "POINT (-0.0 -0.1)",
        "POINT (180 90)",
        "POINT (-180 90)",
        "POINT (NaN 1)",
        "A ((1 2)) 3",
    ],
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every staging table, keyed by table name."""
    rng = random.Random(seed)
    sales = _with_duplicates(rng, _generate_sales(rng, 500))
    deliveries = [
        {**sale, "record_id": record_id, "delivery_date": rng.choice(DATES[10:16])}
        for record_id, sale in zip(
            rng.sample(range(1000), 120), _generate_sales(rng, 120)
        )
    ]
    holidays = [
        {
            "date_text": _generate_date_text(rng),
            "holiday": rng.choice(["Thaw Day", "Wren's Day", "Wren’s Day", None]),
        }
        for _ in range(25)
    ]
    raw_holidays = [
        {"Date": row["date_text"], "Holiday": row["holiday"], "Note": 1}
        for row in holidays
    ] + [{}]
    return {
        "staging_sales": sales,
        "staging_holidays": _with_duplicates(rng, holidays),
        "staging_weather": _with_duplicates(
            rng, _generate_weather(rng, 160, [math.nan, math.inf, None])
        ),
        "weekly_sales": _with_duplicates(rng, deliveries),
        "sales_csv": _with_duplicates(rng, _generate_sales_lines(rng, sales[:200])),
        "holiday_json": _files(
            [
                json.dumps(raw_holidays, indent=2, ensure_ascii=False),
                "[]",
                '[{"Date": "1/1/16"',
                "",
            ]
        ),
        "weather_csv": _files(
            [_generate_weather_csv(rng, row_count) for row_count in (30, 30, 20, 20, 0)]
        ),
    }


def generate_boundary_tables(seed: int) -> dict[str, list[dict]]:
    """Return the output of :func:`tables` with boundary values injected into the sales and weekly deliveries."""

    def inject_boundary_values(row: dict) -> dict:
        # Seed from the row's content so that duplicate rows remain identical.
        rng = random.Random(repr(row))
        return row | {
            column: rng.choice(values)
            for column, values in BOUNDARY_VALUES.items()
            if rng.random() < 0.12
        }

    base_tables = tables(seed)
    return base_tables | {
        name: [inject_boundary_values(row) for row in base_tables[name]]
        for name in ("staging_sales", "weekly_sales")
    }


def _generate_sales(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        store_number = rng.choice([7, 7, 7, 7, *range(1, 15)])
        item_number = rng.choice([1, 1, 2, 2, 3, *range(1, 13)])
        row = {column: rng.choice(values) for column, values in CHOICES.items()}
        store_rng = random.Random(store_number + 100 * (rng.random() < 0.15))
        row |= {
            column: store_rng.choice(CHOICES[column]) for column in schemas.STORE_FIELDS
        }
        invoice_number = f"INV-{rng.randrange(25)}{rng.randrange(40):03d}"
        row |= {
            "invoice_number": rng.choice(
                [invoice_number] * 30 + ["", "001", "inv-1001"]
            ),
            "sales_date": rng.choice(
                DATES[item_number:28] if item_number > 6 else DATES
            ),
            "store_number": float(store_number),
            "item_number": float(item_number),
        }
        rows.append(
            {
                column: None if rng.random() < 0.04 else value
                for column, value in row.items()
            }
        )
    return [*rows, dict.fromkeys(rows[0])]


def _generate_weather(
    rng: random.Random, count: int, invalid_readings: list
) -> list[dict]:
    return [
        {
            "county": rng.choice(WEATHER_COUNTIES),
            "state": rng.choice(["Westmark", "West, Mark", None]),
            "average_temperature": rng.choice(
                [-0.5, 0.0, 9.75, 10.0, 10.25, 41.5, 74.5, *invalid_readings]
            ),
            "latitude_generated": rng.choice([45.0, invalid_readings[0]]),
            "longitude_generated": None,
            "year": rng.choice([2016, 2016, 2017, 2017, 2018, None]),
            "month": rng.randint(1, 13),
        }
        for _ in range(count)
    ]


def _generate_date_text(rng: random.Random) -> str | None:
    date = rng.choice(DATES)
    parseable_dates = [
        f"{date.day}/{date.month}/{date:%y}",
        f"{date:%d/%m/%Y}",
        f"{date:%d/%m/%y}",
    ] * 4
    return rng.choice(
        [
            *parseable_dates,
            "31/2/16",
            f"{date}",
            "1/1/016",
            " 1/1/16",
            "3/1/50",
            "3/1/49",
            None,
        ]
    )


def _generate_sales_lines(rng: random.Random, sales: list[dict]) -> list[dict]:
    """Generate sales CSV lines, some of them intentionally malformed."""
    lines = ["", "  \t", "END OF PAGE", "#1,2", "," * 23, "," * 24]
    for sale in sales:
        fields = [
            _generate_date_text(rng) if column == "sales_date" else sale[column]
            for column in schemas.SALES.names
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(24)] = rng.choice(
                ["$1.50", "n/a", "866-4", "12d", "1.005", "-2.5", "1,5", "9" * 12]
            )
        lines.append(
            _to_csv_line(
                rng.choice(
                    [fields] * 8 + [fields[:19], [*fields, ""], [*fields, "x", "y"]]
                )
            )
        )
    return [
        {"file_name": f"sales {rng.randrange(4)}.csv", "line": line} for line in lines
    ]


def _generate_weather_csv(rng: random.Random, count: int) -> str:
    header = rng.sample(
        [*schemas.WEATHER_HEADERS, "Station Count", "county"], rng.choice([8, 9, 9])
    )
    rows = [
        [row.get(schemas.WEATHER_HEADERS.get(name), 3) for name in header]
        for row in _generate_weather(rng, count, ["n/a"])
    ]
    line_ending = rng.choice(["\r\n", "\n"])
    return line_ending.join([_to_csv_line(header), *map(_to_csv_line, rows), ""])


def _to_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _files(contents: list[str]) -> list[dict]:
    return [
        {"file_name": f"file{i}", "content": content}
        for i, content in enumerate(contents)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
