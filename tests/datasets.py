"""Small input tables for the tests. All rows are synthetic, including the deliberately invalid ones."""

import math
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LAST_DAY = date(2018, 8, 31)
WEEKLY_SEASONALITY = (10, 10, 12, 12, 15, 25, 30)
EXPORT_HEADER = "calendar date,material ID,material name,business,category,shop name,SFS name,number"

_TEXT_FIELDS = [
    (name, pa.string())
    for name in ("material_name", "business", "category", "shop_name", "sfs_name")
]
_LINE_FIELDS = [
    ("calendar_date", pa.string()),
    ("material_id", pa.int64()),
    *_TEXT_FIELDS,
    ("quantity", pa.float64()),
]
SCHEMAS = {
    "shop_sales": _LINE_FIELDS,
    "outlet_sales": [
        _LINE_FIELDS[0],
        ("material_code", pa.string()),
        *_LINE_FIELDS[2:],
    ],
    "sales_feed": [
        ("line_id", pa.int64()),
        ("posted_at", pa.timestamp("us")),
        *_LINE_FIELDS,
    ],
    "sales_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("received_at", pa.timestamp("us")),
        ("content", pa.binary()),
    ],
    "calendar_days": [
        ("calendar_date", pa.string()),
        ("fiscal_year", pa.int32()),
        ("fiscal_week", pa.int32()),
        ("holiday_name", pa.string()),
        ("is_workday", pa.bool_()),
    ],
    "planner_forecasts": [
        ("forecast_id", pa.int64()),
        ("material_id", pa.int64()),
        ("origin_date", pa.date32()),
        ("horizon", pa.int32()),
        ("quantity", pa.float64()),
        ("issued_at", pa.timestamp("us")),
        ("note", pa.string()),
    ],
    "shop_stock": [
        ("stock_date", pa.date32()),
        ("material_id", pa.int64()),
        ("shop_name", pa.string()),
        ("on_hand", pa.float64()),
    ],
}

INVALID_DATES = [
    None,
    "",
    " ",
    "0",
    " 0 ",
    "N/A",
    "20180231",
    "2018-02-30",
    "20181301",
    "00000101",
    "2018-08/30",
    "2018.08.30",
    "2018-8-30",
    "2018083",
    "201808301",
    "+2018083",
    "-2018083",
    "20180830\n",
    "\t20180830",
    "２０１８０８３０",
    "2018-08-30 00:00:00",
    "2018-08-",
    "2018 830",
]
# The full-width tilde sorts before the emoji by code point, but not by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Tea",
    "tea",
    "Tea ",
    "Ｔea",
    "绿茶",
    "～",
    "🍵",
    'a,"b"\nc',
]
EDGE_CASE_QUANTITIES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.0,
    0.125,
    1e6,
]


def day(offset):
    """Return the date ``offset`` days after ``LAST_DAY``."""
    return LAST_DAY + timedelta(days=offset)


def line(offset, material, quantity, **fields):
    return {
        "calendar_date": f"{day(offset):%Y%m%d}",
        "material_id": material,
        "quantity": quantity,
        **fields,
    }


def make_feed_line(line_id, posted_offset, *line_args, **fields):
    return {
        "line_id": line_id,
        "posted_at": datetime.combine(day(posted_offset), time(12)),
        **line(*line_args, **fields),
    }


def entry(forecast_id, material, origin_offset, horizon, quantity, issued_hour=8):
    return {
        "forecast_id": forecast_id,
        "material_id": material,
        "origin_date": None if origin_offset is None else day(origin_offset),
        "horizon": horizon,
        "quantity": quantity,
        "issued_at": datetime.combine(LAST_DAY, time(issued_hour)),
    }


def count(offset, material, shop, on_hand):
    stock_date = None if offset is None else day(offset)
    return {
        "stock_date": stock_date,
        "material_id": material,
        "shop_name": shop,
        "on_hand": on_hand,
    }


def make_export_file(file_id, lines):
    records = [
        f"{row['calendar_date']},{row['material_id']},绿茶,,,,,{row['quantity']}"
        for row in lines
    ]
    return {
        "file_id": file_id,
        "content": "\n".join([EXPORT_HEADER, *records]).encode("gb18030"),
    }


def daily(material, start_offset, end_offset, quantity=1.0, **fields):
    """Return one sales line per day from ``start_offset`` to ``end_offset``, inclusive."""
    return [
        line(offset, material, quantity, **fields)
        for offset in range(start_offset, end_offset + 1)
    ]


def ramp(material=1):
    """Return 181 daily sales lines with quantities increasing from 0 to 180."""
    return [line(step - 180, material, float(step)) for step in range(181)]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def frame(spark, rows, table_name="shop_sales"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def calendar(start_offset=-420, end_offset=60):
    return [
        {
            "calendar_date": f"{day(offset):%Y%m%d}",
            "fiscal_year": day(offset).isocalendar().year,
            "fiscal_week": day(offset).isocalendar().week,
            "holiday_name": "Kite Fair, 鸢集" if offset % 45 in (20, 21) else None,
            "is_workday": day(offset).weekday() < 5,
        }
        for offset in range(start_offset, end_offset + 1)
    ]


def seasonal_sales(offset, material):
    return float(material * WEEKLY_SEASONALITY[day(offset).weekday()])


def make_seasonal_tables():
    """Build tables for 20 materials with the same weekly seasonality at different scales, plus some new materials.

    Sales are split 3:1 between two shops.
    """

    def make_sales_lines(material, offsets):
        shop_shares = {"North": 0.75, "South": 0.25}
        return [
            line(
                offset,
                material,
                seasonal_sales(offset, material % 100) * share,
                shop_name=shop,
                category=category,
            )
            for offset in offsets
            for shop, share in shop_shares.items()
            for category in [(None, "Tea", "Rice")[material % 3]]
        ]

    lines = [
        row
        for material in range(1, 20)
        for row in make_sales_lines(material, range(-200, 1))
    ]
    lines += make_sales_lines(20, range(-200, -1))
    for material, start_offset in {
        101: -2,
        102: -3,
        105: -30,
        110: -60,
        120: -120,
    }.items():
        lines += make_sales_lines(material, range(start_offset, 1))
    future_lines = [
        row
        for material in range(1, 19)
        for row in make_sales_lines(material, range(1, 11))
    ]
    feed = [
        row | {"line_id": n, "posted_at": datetime(2018, 9, 11)}
        for n, row in enumerate(future_lines)
    ]
    return {
        "shop_sales": lines,
        "outlet_sales": [
            row | {"material_code": f"KV-{row['material_id']}{row['shop_name']}"}
            for row in lines
        ],
        "sales_feed": feed + feed[:40],
        "sales_files": [make_export_file(n, lines[n::3]) for n in range(3)],
        "calendar_days": calendar(),
    }


def make_edge_case_tables():
    """Build tables with series that start and end on boundary dates, and dirty values in every column."""
    rng = random.Random(7)

    def make_dirty_line(offset, material):
        date_str = day(offset).strftime(
            rng.choice(["%Y%m%d", "%Y%m%d", "%Y-%m-%d", "%Y/%m/%d", "  %Y%m%d "])
        )
        return {
            "calendar_date": (
                rng.choice(INVALID_DATES) if rng.random() < 0.05 else date_str
            ),
            "material_id": material,
            "quantity": (
                rng.choice(EDGE_CASE_QUANTITIES)
                if rng.random() < 0.1
                else rng.randint(1, 40) / 4
            ),
            **{name: rng.choice(EDGE_CASE_TEXTS) for name, _ in _TEXT_FIELDS},
        }

    lines = [make_dirty_line(offset, 0) for offset in range(-250, 1) for _ in range(8)]
    for material in (-5, 7, 2**40, None):
        lines += [
            make_dirty_line(offset, material)
            for offset in range(-250, 1)
            if rng.random() < 0.6
        ]
    spans = {
        11: (-118, 0),
        12: (-180, -10),
        13: (-180, -2),
        14: (-121, 0),
        15: (-122, 0),
        16: (-300, -200),
    }
    for material, span in spans.items():
        lines += daily(material, *span, quantity=material / 2, shop_name="Tea")
    lines += (
        daily(17, -200, 0, quantity=0.1)
        + daily(18, -9, 3, quantity=-1.0)
        + daily(19, -150, 0, quantity=None)
    )
    lines += [
        line(-300, 20, 4.0),
        line(0, 20, 6.0),
        line(1, 21, 2.0),
        line(-1, 7, 1.0, sfs_name="Renamed"),
    ]
    lines += lines[::50]

    materials = [0, 7, 11, 12, 16, 18, 22, None]
    feed = [
        make_dirty_line(
            posted_offset - rng.choice([0, 0, 0, 1, 2, 9, 40, 400, -1]),
            rng.choice(materials),
        )
        | {
            "line_id": n - 50,
            "posted_at": datetime.combine(
                day(posted_offset), rng.choice([time.min, time.max])
            ),
        }
        for n, posted_offset in enumerate(rng.choices([2, 3, 4, 7, 8, 12], k=300))
    ]
    planner_forecasts = [
        entry(
            n,
            rng.choice([*materials, 13, 17, 999]),
            rng.choice([None, -179, *range(-12, 8)]),
            rng.choice([0, 0, 1, 1, 2, 2, 3, -1, None]),
            rng.choice([*EDGE_CASE_QUANTITIES, 1.0, 2.5, 6.0, 30.0]),
            issued_hour=rng.randint(8, 10),
        )
        for n in range(1500)
    ]
    material_codes = dict(
        zip(
            [0, -5, 7, 2**40, 11, 12, 13, 14, 17],
            ["KV-7", "kv-7", "0007", "7", "new", "", " 7", "🍵", "～"],
        )
    )
    calendar_rows = [row for row in calendar(-150, 5) if rng.random() < 0.9]
    calendar_rows[3] |= {"holiday_name": "", "is_workday": None, "fiscal_week": None}
    calendar_rows += [
        {"calendar_date": text, "holiday_name": "Never"}
        for text in ("2018-08-30", " 20180829", "20180231")
    ]
    return {
        "shop_sales": lines,
        "outlet_sales": [
            row | {"material_code": material_codes.get(row["material_id"])}
            for row in lines
        ],
        "sales_feed": feed + feed[:30] + [feed[0]] * 100,
        "calendar_days": calendar_rows + calendar(110, 110),
        "planner_forecasts": planner_forecasts,
        "shop_stock": [
            count(
                *map(
                    rng.choice,
                    (
                        [None, *range(-185, 4)],
                        [*materials, 20],
                        EDGE_CASE_TEXTS[:5],
                        EDGE_CASE_QUANTITIES,
                    ),
                )
            )
            for _ in range(4000)
        ],
    }
