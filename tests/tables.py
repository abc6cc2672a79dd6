"""Builders for small test input tables. All rows are synthetic, and some are intentionally malformed."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.workspace import create_small_table

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,3)": pa.decimal128(18, 3),
}
CSV_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)

PRODUCT_NAMES = [
    "CUP",
    "MUG",
    " MUG\u00a0",
    "RED MUG",
    "MUG, RED",
    "MAT 40x40cm",
    "TRADITIONAl TIN",
    "NA",
    "ÉCRU JUG",
]
EDGE_CASE_PRODUCT_NAMES = [
    '7" FRAME',
    "W\\ LID\\",
    "TWO\nLINES",
    "OLD\rBREAK",
    "NEW\r\nBREAK",
    "#1 PEN",
    "XＡ",
    "X\U0001d400",
]
NOTES = [
    "check",
    "recheck",
    "Check",
    "check wet",
    "damaged",
    "Damaged, wet",
    "wet damaged",
    "damages",
    "found",
]
EDGE_CASE_NOTES = [
    "",
    " \t",
    "??",
    "17",
    "Notebook",
    "wrongly lost",
    "café error",
    "破损",
]
LONG_NOTES = ["box crushed " * 9, "lid crushed " * 8]


def line(
    invoice="1",
    code="10",
    text="MUG",
    quantity=1,
    at="2023-01-31",
    price="1",
    customer=1,
    country="Aldermark",
):
    """Build a raw invoice line, using defaults for unspecified fields."""
    timestamp = None if at is None else datetime.fromisoformat(at)
    return (
        invoice,
        code,
        text,
        quantity,
        timestamp,
        None if price is None else Decimal(price),
        customer,
        country,
    )


def make_feed_message(message_id: int, sent_at: str = "2024-05-01", **line_fields):
    """Build a feed message containing one invoice line."""
    return message_id, datetime.fromisoformat(sent_at), *line(**line_fields)


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_small_table(spark, rows, TABLE_SCHEMAS[table_name])


def create_ledger_df(spark: SparkSession, *lines: tuple) -> DataFrame:
    """Create an ``invoice_lines`` DataFrame from the given lines."""
    return table(spark, "invoice_lines", lines)


def write_parquet(path: Path, table_name: str, rows) -> None:
    """Write rows to a single Parquet file with the schema of the named input table."""
    fields = (
        field.split(" ")
        for field in TABLE_SCHEMAS[table_name].replace("`", "").split(", ")
    )
    schema = pa.schema({column: ARROW_TYPES[data_type] for column, data_type in fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Sample tables from a few edge-case values to cover combinations of nulls, ties, duplicates and special characters."""
    rng = random.Random(seed)
    descriptions = [
        *PRODUCT_NAMES,
        *EDGE_CASE_PRODUCT_NAMES,
        *NOTES,
        *EDGE_CASE_NOTES,
        *LONG_NOTES,
        None,
    ]
    lines = [_generate_edge_case_line(rng, descriptions) for _ in range(900)]
    feed = [
        (
            message_id,
            datetime(2024, rng.choice([5, 6]), 1),
            *_generate_edge_case_line(rng, [*descriptions, "NEW NAME", "mouldy"], 45),
        )
        for message_id in range(150)
    ]
    rules = [
        ("exclude", None, "found"),
        ("exclude", None, "recheck"),
        ("override", None, "NEVER USED"),
    ]
    rules += [
        ("exclude", str(rng.randrange(120)), rng.choice(PRODUCT_NAMES + NOTES))
        for _ in range(400)
    ]
    rules += [
        ("override", str(rng.randrange(12)), f"FORCED {index}") for index in range(9)
    ]
    return {
        "invoice_lines": lines + rng.sample(lines, 40),
        "invoice_feed": feed + rng.sample(feed, 30),
        "invoice_csv": _generate_edge_case_exports(rng),
        "description_rules": [(rule_id, *rule) for rule_id, rule in enumerate(rules)],
        "description_merges": [
            (merge_id, rng.choice(descriptions), rng.choice(descriptions))
            for merge_id in range(70)
        ],
        "product_labels": [
            (
                label_id,
                _generate_edge_case_code(rng),
                rng.choice(["kitchen", "toys", None]),
            )
            for label_id in range(150)
        ],
        "note_labels": [
            (
                label_id,
                rng.choice(descriptions),
                rng.choice(["Damaged", "Mix up", None]),
            )
            for label_id in range(40)
        ],
    }


def _generate_edge_case_code(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, None, "", "  ", "ship", "SHIP\n", "007b", "007B", "007", "5ß", "5é"]
        )
    return str(rng.randrange(120)) + rng.choice(["", "", "", " ", "a", "A\u3000"])


def _generate_edge_case_line(
    rng: random.Random, descriptions: list, num_customers: int = 40
) -> tuple:
    # The base timestamp falls in the Central European daylight saving time (DST) gap.
    timestamp = datetime(2023, 3, 26, 2, 30) + timedelta(
        days=rng.choice([0, 0, 1, 5, 30, 31, 90, 91, 200, 360, 361, 400, -500]),
        seconds=rng.choice([0, 0, 0.5, -9000, 77399.999]),
    )
    invoice = rng.choice(["", "", "", "", "", "\x1c", "C", "RC", "c"]) + str(
        rng.randrange(60)
    )
    return line(
        invoice=rng.choice([invoice] * 18 + [None, " "]),
        code=_generate_edge_case_code(rng),
        text=rng.choice(descriptions),
        quantity=rng.choice([1, 1, 1, 2, 2, 3, 0, -1, -4, 500, None]),
        at=rng.choice([timestamp.isoformat()] * 9 + [None]),
        price=rng.choice(["2.5", "2.5", "0.001", "19.99", "0", "-30", "1000", None]),
        customer=rng.choice(
            [
                7,
                7,
                None,
                -5,
                2**40,
                rng.randrange(num_customers),
                rng.randrange(10 * num_customers),
            ]
        ),
        country=rng.choice(
            [
                "Aldermark",
                "Aldermark",
                " Aldermark\t",
                "aldermark",
                "Issoria",
                "MISSING",
                "",
                None,
            ]
        ),
    )


def _generate_edge_case_exports(rng: random.Random) -> list[tuple]:
    valid_values = {
        "Invoice": ["1", "C2", '"3"', " 4", "NA"],
        "StockCode": ["10", "10a", '""', "20", "n/a"],
        "Description": [
            "MUG",
            '"7"" FRAME, RED"',
            '7" FRAME',
            "LID\\",
            "check",
            "wet",
            '"NULL"',
            " NA",
            " ",
            "é\r",
        ],
        "Quantity": ["1", "-2", '"3"', "4.0", "007", "", "nan"],
        "InvoiceDate": [
            "2023-03-26 02:30:00",
            "2024-02-29 23:59:59",
            '"2023-01-31 17:05:00"',
            "None",
        ],
        "Price": ["2.5", "-0.125", "0", "999999999999999.999", "#N/A"],
        "Customer ID": ["20417.0", "-5", "999999999999999999", "", "<NA>"],
        "Country": ["Aldermark", '"Issoria, North"', "null "],
    }
    invalid_values = {
        "Description": ['"OPEN', '"SHUT" EARLY', "A,B", '"'],
        "Quantity": ["1.5", " 1", "+1", "1e3", "٣", "1" * 19],
        "InvoiceDate": [
            "2023-02-29 10:00:00",
            "2023-01-31",
            "2023-01-31 24:00:00",
            "2023-01-31 23:59:60",
            "2023-1-3",
        ],
        "Price": ["1.2345", ".5", "5.", "1" * 16],
        "Customer ID": ["20417.00", "x"],
    }
    columns = CSV_HEADER.split(",")
    headers_by_file = {
        "plain.csv": columns,
        "with till & é%20.csv": ["Till", *reversed(columns)],
        "_dir/quoted.csv": [f'"{column}"' for column in columns],
        "short.csv": columns[:4],
        "twice.csv": [*columns, "Price"],
    }
    records_by_file = {
        "only header.csv": [CSV_HEADER],
        "late header.csv": ["", CSV_HEADER, "1,10,MUG,1,,,,"],
    }
    for file_name, header in headers_by_file.items():
        records = [",".join(header), "", " ", ",".join(header), "1,10"]
        for _ in range(70):
            value_pools = [
                (invalid_values if rng.random() < 0.12 else valid_values).get(
                    column.strip('"'), ["7"]
                )
                for column in header
            ]
            records.append(",".join(map(rng.choice, value_pools)))
        records_by_file[file_name] = records + records[-2:]
    rows = [
        (file_name, line_number, record)
        for file_name, file_records in records_by_file.items()
        for line_number, record in enumerate(file_records, start=1)
    ]
    return rng.sample(rows, len(rows))
