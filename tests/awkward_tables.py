"""Small edge-case tables with boundary values, ties, nulls, duplicates and a skewed key with a third of the rows.

All names, addresses and numbers are synthetic, and the malformed values are intentional.
"""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyline.sources.tables import EMPLOYEE_COLUMNS, SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

IDS = ["7"] * 6 + ["007", "7 ", "10", "9", "", '"7"', "é", "😀", "\uffee", "#1"]
NAMES = [
    "Café",
    "Cafe",
    "Cafe\u0301",
    "ﬁne Mug",
    "fine Mug",
    "茶碗",
    "чашка",
    "",
    " ",
    " padded ",
    "Mug Mug | 2",
    '"quoted',
    'a "b" c',
    '""',
    "a,b",
    "back\\slash\\",
    "ends in CR\r",
    "#hash",
    "null",
    "½ x²",
    "long " * 300,
]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00.000000",
    "2024-03-01 24:00:00.000000",
    "2024-03-01 10:00:60.000000",
    "pending",
    "",
    "0000-00-00 00:00:00.000000",
    "0000-01-01 00:00:00.000000",
    "2024-03-01 10:00:00.123",
    "2024-03-01",
    "2024-03-01T10:00:00.000000",
    "2024-03-01 10:00:00x000000",
    "2024-3-1 10:00:00.000000",
    "2024-13-01 10:00:00.000000 2024-04-01 10:00:00.000000",
]
PRICES = ["0", "1", "1.5", "2.50", "19.99", "-3.10", "9999999999.99"]
QUANTITIES = [-600, -2, 0, 1, 5, 6, 89, 90, 400, 999, 1000]
EDGE_CASE_NUMBERS = [
    "",
    "n/a",
    "80.0",
    "+5",
    " 12 ",
    "1,299",
    "1e3",
    "9" * 22,
    "٣",
    "5\r",
    "1.234",
    ".5",
    "5.",
    "\u00a090",
]
WORDS = [
    "the",
    "the",
    "the",
    "the",
    "The",
    "of",
    "of",
    "Delhi",
    "Delhiite",
    "NewDelhi",
    "Company's",
    "company",
    "'",
    "'Company",
    "naïve",
    "nai\u0308ve",
    "it’s",
    "a_b",
    "x²",
    "1947",
    "слово",
    "𝐚𝐛𝐜𝐝𝐞𝐟𝐠𝐡𝐢𝐣",
    "😀",
    "well-being",
    "ninelette",
]
JOIN_DATES = [
    "1/5/24",
    "01/05/24",
    "2/29/00",
    "2/29/24",
    "2/30/24",
    "13/1/24",
    "1/5/2024",
    "0/5/24",
    "1/5/24\r",
]
WINERY_PARTS = [
    "California",
    "Californian",
    "california",
    "Califórnia",
    "St.",
    "Sty",
    "100%",
    "rosé",
    '"a,b"',
    ".*.*",
    "\r",
]
BLANKS = ["", " ", "\t", "\u00a0\u2003", "\u200b", "\x1c", "\x85", "...", "\r"]


def build() -> dict[str, list[tuple]]:
    """Generate deterministic rows for each table, keyed by table name."""
    rng = Random(20)
    sales = [_make_sale(rng) for _ in range(900)]
    sales += rng.sample(sales, 40)
    feed = rng.sample(sales, 60) + [_make_sale(rng) for _ in range(240)]
    employees = [_make_employee(rng) for _ in range(80)]
    updated_employees = [
        (*row[:25], rng.choice([None, "1"]), *row[26:]) for row in employees[20:50]
    ]
    return {
        "sale_records": sales,
        "sale_feed": _number_lines(
            rng,
            [
                _make_raw_line(rng, sale[:3], sale[3:5], "\t")
                for sale in feed + feed[:9]
            ],
        ),
        "sale_export": _number_lines(
            rng, [_make_raw_line(rng, sale[1:3], sale[4:2:-1], ",") for sale in feed]
        ),
        "offers": [
            (
                product_id,
                rng.choice(["Flash", "flash", "Bundle", None]),
                rng.choice([-5, 0, 1, 33, 100, 150, None]),
            )
            for product_id in [
                "7",
                "7",
                "7",
                "7",
                "9",
                "9",
                "",
                None,
                "😀",
                '"7"',
                "unsold",
            ]
            * 2
        ]
        + [("unsold", "a\n007", 5), ("10\tx", "Flash", 5), ("x\n7 ", "Flash", 5)],
        "employees_first": employees + employees[:5],
        "employees_second": employees[:20]
        + updated_employees
        + [_make_employee(rng) for _ in range(30)],
        "contact_emails": _make_contacts(
            rng, "p{}@mail.test", [" P1@Mail.test ", "É@x.test", "é@x.test", "a|b"], 0
        ),
        "contact_phones": _make_contacts(
            rng, "000-{}", ["(000) 2", "no digits", "٣"], 1
        ),
        "flower_measurements": [
            (n % 3, n + 2, *flower) for n, flower in enumerate(_make_flowers(rng))
        ],
        "text_lines": _number_lines(rng, [_make_sentence(rng) for _ in range(300)]),
        "winery_lines": _number_lines(rng, [_make_winery_line(rng) for _ in range(60)]),
        "documents": [
            (
                n,
                _maybe_null(rng, _make_sentence(rng)),
                rng.choice(["en", "EN", "", None]),
            )
            for n in range(60)
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column.split()[0], ARROW_TYPES[column.split()[1]])
                for column in ddl.split(", ")
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _number_lines(rng: Random, lines: list[str]) -> list[tuple]:
    """Assign file IDs and line numbers, with half of the lines in one file and occasional numbering gaps."""
    last_line_no = dict.fromkeys([-1, 2, 10, 1 << 40], 0)
    rows = []
    for line in lines:
        file_id = rng.choice([2, 2, *last_line_no])
        last_line_no[file_id] += 1 + (rng.random() < 0.1)
        rows.append((file_id, last_line_no[file_id], line))
    return rows


def _make_sale(rng: Random) -> tuple:
    """Generate a sale on or near a half-hour boundary, within three weeks spanning the test time zone's DST change."""
    day = rng.choice([0, 1, 2, 3, 4, 5, 9, 10, 11, 19])
    half_hour = rng.choice([0, 1, 2, 3, 27, 28, 47])
    event_time = datetime(2024, 3, 28) + timedelta(
        days=day, minutes=30 * half_hour, seconds=rng.choice([-1, 0, 0, 1])
    )
    raw_timestamp = f"{rng.choice(['', '', '', ' ', 'at '])}{event_time}.{rng.choice(['000000', '999999', '1234567 UTC'])}"
    delay = rng.choice(
        [-1, 0, 1800, 3600, 3600.5, 3601, 7200, 7200.5, 7201, 86400, 86401, 900000]
    )
    fields = (
        rng.choice(IDS),
        rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.1 else raw_timestamp,
        rng.choice([*NAMES, "two\nlines", "two\r\nlines", "tab\there"]),
        Decimal(rng.choice(PRICES)),
        rng.choice(QUANTITIES),
    )
    return *(_maybe_null(rng, value) for value in fields), event_time + timedelta(
        seconds=delay
    )


def _make_raw_line(rng: Random, texts: tuple, numbers: tuple, separator: str) -> str:
    numbers = [
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.15 else number
        for number in numbers
    ]
    fields = [
        "" if value is None else str(value).replace("\n", " ")
        for value in (*texts, *numbers)
    ]
    return separator.join(
        rng.choice([fields] * 12 + [fields[:-1], [*fields, "95"], [*fields, ""], []])
    )


def _make_employee(rng: Random) -> tuple:
    choices = {
        "emp_id": [str(rng.randrange(300))] * 6 + ["007", "007", None],
        "first_name": ["P1", " p2", "É", "Front"],
        "last_name": ["Doe", "DOE ", "Desk"],
        "gender": ["M", "M", "F", "m", " M"],
        "email": ["p0@mail.test", "P1@mail.test", "other@mail.test"],
        "join_date": JOIN_DATES,
        "join_year": ["2024", "2024", "1924", "2000", "1900", "2124", "24"],
        "join_month_short": ["Jan", "Jan", "Feb", "JAN"],
        "join_weekday_short": ["Fri", "Sat", "Tue", "Thu", "fri"],
        "salary": [
            "0",
            "100",
            "100",
            "250",
            "007",
            "999999999",
            "1234567890",
            "61k",
            " 5",
            "5\r",
        ],
        "zip": ["00123"],
        "region": ["Coast", "coast", None],
        "password": ["made\\up", '"made-up', " #madeup ", "made-up\r"],
    }
    return tuple(
        _maybe_null(rng, rng.choice(choices.get(name, ["x"])))
        for name in EMPLOYEE_COLUMNS
    )


def _make_contacts(
    rng: Random, template: str, edge_case_values: list[str], offset: int
) -> list[tuple]:
    """Generate contact rows in which emails and phones alternately link 60 people into a chain.

    One value is shared by `20 + offset` people: 20 for emails and 21 for phones.
    """
    chain_rows = [
        (f"p{n + step} doe", template.format(n))
        for n in range(offset, 60, 2)
        for step in (0, 1)
    ]
    shared_value_rows = [
        (f"crowd {offset} {n}", template.format(999)) for n in range(20 + offset)
    ]
    names = ["front desk"] * 4 + [
        "Front Desk",
        " p1 doe",
        "é doe",
        "😀",
        "\uffee",
        "",
        None,
    ]
    values = [template.format(100), template.format(101), *edge_case_values, "", None]
    return [
        *chain_rows,
        *shared_value_rows,
        *((rng.choice(names), rng.choice(values)) for _ in range(90)),
        ("valueless", None),
    ]


def _make_flowers(rng: Random) -> list[tuple]:
    def sample_measurements(base_mean: float) -> list[float]:
        return [round(rng.gauss(base_mean + i, 0.4), 1) for i in range(4)]

    flowers = [
        (*sample_measurements(mean), label)
        for label, mean in [("a", 1), ("a", 1), ('b,"B"', 3), ("", 5)] * 90
    ]
    flowers += [
        (*sample_measurements(2), label)
        for label in [None] * 20 + ["a ", "A", "two\nlines"]
    ]
    flowers += [(2.5, *sample_measurements(7)[1:], "constant") for _ in range(30)]
    flowers += [
        (x, y, round(x + y, 1), z, "collinear")
        for x, y, z, _ in (sample_measurements(9) for _ in range(30))
    ]
    flowers += [(value, -value, 1.005, None, "ties") for value in (0.1, 0.1, 0.1, 0.2)]
    flowers += [
        (value, *sample_measurements(1)[1:], "a")
        for value in (None, math.nan, math.inf, -math.inf, 47.0)
    ]
    rng.shuffle(flowers)
    return flowers


def _make_sentence(rng: Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(BLANKS)
    return "".join(
        word + rng.choice([" ", ", ", "\t"])
        for word in rng.choices(WORDS, k=rng.randint(1, 7))
    )


def _make_winery_line(rng: Random) -> str:
    return rng.choice(["", " "]) + ",".join(
        rng.choices(WINERY_PARTS, k=rng.randint(0, 4))
    )
