"""Sample staging tables for tests. All names, addresses and corrupt values are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmark.sources.staging import (
    ORDERS,
    REGION_MAP,
    RETURNS,
    TARGETS,
    TEXT_COLUMNS,
    USER_REGIONS,
)

# Force large-data execution plans on small tables: no automatic broadcast joins, and sorts span many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "40k",
}

_LOAD_METADATA_TYPES = {"load_id": pa.int64(), "loaded_at": pa.timestamp("us")}
_DEFAULT_LOAD_METADATA = {"load_id": 1, "loaded_at": datetime(2021, 3, 2, 2)}

_DEFAULT_ORDER = {
    "row_id": "1",
    "order_id": "O-1",
    "order_date": "3/1/2021",
    "ship_date": "12/31/2021",
    "ship_mode": "Ground",
    "customer_id": "C-1",
    "customer_name": "Tavo Keleth",
    "segment": "Household",
    "country_region": "Ondravel",
    "city": "Pelmark",
    "state": "Norvale",
    "postal_code": "12345",
    "region": "West",
    "product_id": "P-1",
    "category": "Furniture",
    "sub_category": "Tables",
    "product_name": "Oak Table",
    "sales": "100",
    "quantity": "1",
    "discount": "0",
    "profit": "20",
}

_REGION_CROSSWALK = [
    (name, name) for name in ("West", "East", "Central", "South", "Overseas")
] + [("W", "West")]


def order(**fields: object) -> dict:
    """Build a raw order row, using valid defaults for any fields not provided."""
    return _DEFAULT_ORDER | _DEFAULT_LOAD_METADATA | fields


def make_return_record(
    order_id: str | None, return_status: str | None = "Yes", **load_metadata: object
) -> dict:
    return (
        {"return_status": return_status, "order_id": order_id}
        | _DEFAULT_LOAD_METADATA
        | load_metadata
    )


def write_table(
    path: Path,
    table: str,
    rows: Iterable[Mapping | Sequence],
    row_group_size: int = 1000,
) -> None:
    column_types = dict.fromkeys(TEXT_COLUMNS[table], pa.string()) | (
        _LOAD_METADATA_TYPES if table in (ORDERS, RETURNS) else {}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        path,
        row_group_size=row_group_size,
    )


def write_staging(
    staging_dir: Path,
    orders: Iterable = (),
    returns: Iterable = (),
    targets: Iterable = (),
    grants: Iterable = (),
) -> str:
    rows_by_table = {
        ORDERS: orders,
        RETURNS: returns,
        TARGETS: targets,
        REGION_MAP: _REGION_CROSSWALK,
        USER_REGIONS: grants,
    }
    for table, rows in rows_by_table.items():
        write_table(staging_dir / f"{table}.parquet", table, rows)
    return str(staging_dir)


# Deliberately malformed or edge-case values, by column. Any column may also be null, empty or whitespace-padded.
_EDGE_CASE_VALUES = {
    "order_id": ["o-1", "O-1\t", "Ö-9"],
    "order_date": [
        "2/29/2019",
        "2/29/2020",
        "2020-02-29",
        "31-12-2021",
        "1/1/2022",
        "12/31/2017",
        "3/7/19",
        "TBC",
    ],
    "ship_date": [
        "1/1/1500",
        "2019-1-5",
        "13/1/2020",
        "01-01-2018",
        "9999-12-31",
        "1/1/0000",
        "5/5/2020\n",
    ],
    "customer_id": ["c-1", "Ｃ-1", "\U0001f600"],
    "customer_name": ["Éva  Ørn", "\U0001f600 Smile", " N/A", "unknown", "-", "O'Hara"],
    "segment": ["household", "Ünknown"],
    "city": ["pelmark", "Line\nBreak"],
    "postal_code": ["123", "1234567", "12 4", "١٢٣٤٥", "12345\n"],
    "region": ["WEST", "east", "north  WEST", "south-east", "o'west"],
    "product_id": ["p-1", "Ｐ-1", "\U0001f4e6"],
    "category": ["furniture", "it's", " IT'S"],
    "product_name": [
        '24" Desk, "Oak"',
        "back\\slash",
        "two\r\nlines",
        "NULL",
        "long " * 400,
    ],
    "sales": [
        "0",
        "0.00004",
        "0.00005",
        "-0",
        "-1",
        "1,234.5",
        ",",
        "1e3",
        "+5",
        "5.",
        ".5",
        "9" * 11,
        "7\n",
        "７",
    ],
    "quantity": ["0", "-2", "007", "1.0", "2147483647", "2147483648", "1,000"],
    "discount": [
        "1",
        "1.00004",
        "1.00005",
        "-0.00004",
        "-0.1",
        "0.9999",
        "0.125",
        "0.025",
        "10%",
        "100",
        "0,2",
    ],
    "profit": ["(12.40)", "-1,000.00005", "0", "-0.0", "0." + "1" * 50, "n/a"],
}

_CATEGORY_BY_SUBCATEGORY = {
    "Tables": "Furniture",
    "Seating": "Furniture",
    "Handsets": "Technology",
    "Pens": "Stationery",
    None: None,
}


def _generate_valid_order(rng: random.Random, order_number: int) -> list[dict]:
    """Generate the lines of one order, skewed toward one hot key each for order, customer and product."""
    order_date = date(2018, 3, 1) + timedelta(days=rng.randrange(1402))
    if (order_date.year, order_date.month) == (2019, 6):
        order_date += timedelta(days=730)
    customer_id = 1 if rng.random() < 0.3 else rng.randrange(2, 900)
    location_id = rng.randrange(24)
    lines = []
    for _ in range(rng.choice([1, 2, 3, 6])):
        product_id = (
            1 if rng.random() < 0.25 else rng.randrange(2, rng.choice([30, 30, 400]))
        )
        sub_category = list(_CATEGORY_BY_SUBCATEGORY)[
            (product_id - 1) % len(_CATEGORY_BY_SUBCATEGORY)
        ]
        discount = rng.choice([0, 0, 0.1, 0.3, 0.35, 0.6])
        quantity = rng.randint(1, 4)
        price = 10 * (1 + product_id % 7)
        sales = quantity * price * (1 - discount)
        load_date = order_date + timedelta(days=rng.choice([1] * 9 + [400]))
        lines.append(
            order(
                row_id=str(rng.randrange(50_000)),
                order_id="O-1" if order_number % 8 == 0 else f"O-{order_number}",
                order_date=f"{order_date.month}/{order_date.day}/{order_date.year}",
                ship_date=(order_date + timedelta(days=rng.randint(-1, 9))).isoformat(),
                customer_id=f"C-{customer_id}",
                customer_name=f"Buyer Number{customer_id}",
                segment=["Household", "Business"][customer_id % 2],
                city=f"City {location_id}",
                state=f"State {location_id % 12}",
                region=["West", "East", "Central", "South"][location_id % 4],
                product_id=f"P-{product_id}",
                category=_CATEGORY_BY_SUBCATEGORY[sub_category],
                sub_category=sub_category,
                product_name=f"Item {product_id // 2}" if product_id % 11 else None,
                sales=f"{sales:.2f}",
                quantity=str(quantity),
                discount=str(discount),
                profit=f"{sales - quantity * price * (0.5 + 0.1 * (product_id % 5)):.2f}",
                load_id=load_date.toordinal(),
                loaded_at=datetime(
                    load_date.year, load_date.month, load_date.day, 2, 30
                ),
            )
        )
    return lines


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    """Return a copy of the row with randomly corrupted fields.

    Descriptive attributes of common products are never set to an empty string: it would take precedence over
    the real values and leave nothing to group by.
    """
    row = dict(row)
    is_rare_product = len(row["product_id"]) > len("P-99")
    for column in TEXT_COLUMNS[ORDERS]:
        if rng.random() < 0.03:
            choices = [None, row[column] and f" {row[column]}  "]
            if is_rare_product or column not in (
                "category",
                "sub_category",
                "product_name",
            ):
                choices += ["", "  ", *_EDGE_CASE_VALUES.get(column, [])]
            row[column] = rng.choice(choices)
    return row


def generate_edge_case_orders(seed: int = 7) -> list[dict]:
    """Generate several thousand rows with hot keys, ties, duplicates, empty months and all kinds of corrupt values."""
    rng = random.Random(seed)
    rows = [
        _corrupt_row(rng, row)
        for order_number in range(2, 3000)
        for row in _generate_valid_order(rng, order_number)
    ]
    return rows + rng.sample(rows, 200) + [rows[0]] * 300


def generate_edge_case_returns(seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    order_ids = [f"O-{rng.randrange(3200)}" for _ in range(400)] + [
        "O-1",
        " O-3 ",
        "o-5",
        "",
        None,
    ]
    statuses = ["Yes", "Yes", " No ", "", None]
    return [
        make_return_record(
            order_id, rng.choice(statuses), load_id=year, loaded_at=datetime(year, 6, 1)
        )
        for order_id in order_ids
        for year in rng.sample(range(2018, 2023), rng.choice([1, 1, 2]))
    ]


EDGE_CASE_TARGETS = [
    ("West", "2021", "30000", None, "Ana"),
    (" W ", " 2021 ", " 30.004 ", " 000s ", " "),
    ("W", "2020", "90000.005", "", None),
    ("West", "2022", "10", None, None),
    ("East", "2021", "100", None, None),
    ("East", "2021", "101", None, None),
    ("East", "2019", "0", None, None),
    ("East", "2020", "-5", "12", None),
    ("South", "2021", "25000", None, "Bo"),
    ("South", "2021", "TBD", None, None),
    ("South", "2020", "9" * 13, "000s", None),
    ("Central", "FY21", "1,000", None, None),
    ("Overseas", "2021", "777", None, None),
    ("west", "2019", "1", None, None),
    (None, None, None, None, None),
]

EDGE_CASE_GRANTS = [
    ("ana@shop.example", "West"),
    (" ANA@shop.example", " east "),
    ("ana@shop.example", "WEST"),
    ("bo@shop.example", "South-East"),
    ("cy@shop.example", None),
    ("di@shop.example", " "),
    ("ed@shop.example", "Atlantis"),
    ("", "West"),
    (None, "South"),
]


def write_edge_case_staging(staging_dir: Path, seed: int = 7) -> str:
    return write_staging(
        staging_dir,
        generate_edge_case_orders(seed),
        generate_edge_case_returns(seed),
        EDGE_CASE_TARGETS,
        EDGE_CASE_GRANTS,
    )
