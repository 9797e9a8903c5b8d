"""Small test tables with edge-case rows and skewed keys. All names and records are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from wardsight.sources.tables import SCHEMAS, table_path

REGION_WEIGHTS = [
    ("North", 2, 500),
    ("Sud-Été", 0, 250),
    ("A, B", 7, 250),
    ("Desert", 3, 0),
]
HOSPITAL_REGISTRY = [
    ("Oak", "North"),
    ("Cats", "Old"),
    ("Gone", "North"),
    ("oats", "Old"),
]

REGIONS = ["North", "North", "Sud-Été", "Sud-Été", "A, B", "Flat", "Huge|Zone"]
EDGE_CASE_REGIONS = ["north", " North", "Unknown", "ALL", 'Say "Ah"', "", None]
MONTHS = [
    (2022, 11),
    (2022, 12),
    (2023, 1),
    (2023, 3),
    (2023, 4),
    (2023, 12),
    (2024, 1),
    (2024, 8),
]
HOSPITALS = ["Main Hospital"] * 4 + [
    "Oak",
    "Elm Clinic",
    "elm clinic",
    "Fir",
    "Yew",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    1000.0,
    -1000.0,
    2.5e6,
]

RAW_HOSPITAL_NAMES = [
    *["hôpital MAIN", " Hospital Main\t", "\xa0hospital main"] * 8,
    *[
        "Oak",
        "Oaks",
        "Oats",
        "Cats",
        "Cots",
        "oats ",
        "Oka",
        "Café",
        "Cafe",
        "Café",
        "A",
        "B",
    ],
    *[
        "st pierre hôpital",
        "St Pierre Hospital East",
        "o'vel-tarn 2ND",
        "cliniques du nord",
    ],
    *[
        'The "Best", Ltd\\',
        "ward " * 80,
        "ward " * 40 + "word " + "ward " * 39,
        "#1 Clinic",
    ],
    *["", "  ", None, None],
]
INVALID_AMOUNT_STRINGS = [
    "",
    "abc",
    "1,000",
    "NaN",
    "-Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "1.5\xa0",
]
VALID_AMOUNT_STRINGS = ["\t-5 ", "+7", "1e3", "2.5E+2", ".5", "5.", "0"]
EDGE_CASE_DATE_STRINGS = [
    "",
    "2024-1",
    "01/15/2024",
    " 2023-05-01\t",
    "2023-05",
    "pending",
    "Jan 15 2024",
]
EDGE_CASE_MONTH_STRINGS = ["2023-13", "2023-5", "2023-05-01", "", "2023-05 "]
EDGE_CASE_VALUES = [
    "007",
    " padded ",
    'a "b", c',
    "back\\",
    "#",
    "",
    None,
    "a\r\nb\n",
    "\x00",
]
FIRST_FIELDS = [
    "x",
    '"a,b"',
    '"a ""b"", c"',
    "back\\",
    '5" nail',
    '"' + '"",' * 900 + '"',
]


def make_enriched_line(
    region: str, admission_date: str, amount: object, first_field: str = "x"
) -> str:
    """Build a 17-field CSV line. Values are inserted verbatim, without quoting."""
    return f"{first_field},x,x,x,x,{admission_date},x,x,x,{amount},x,x,x,x,x,h,{region}"


def bill(row_id: int, amount: float | None, **changes: object) -> tuple:
    """Build a ``billings`` row from default values, overriding the columns in ``changes``."""
    defaults = {
        "row_id": row_id,
        "bill_id": row_id,
        "patient_id": row_id,
        "age": 40,
        "gender": "Female",
        "medical_condition": "Flu",
        "admission_type": "Planned",
        "insurer": "Fund",
        "hospital": "Main Hospital",
        "region": "North",
        "admission_date": date(2023, 5, 10),
        "discharge_date": date(2023, 5, 12),
        "amount": amount,
        "received_at": datetime(2023, 5, 20, 12),
    }
    return tuple((defaults | changes).values())


def write_tables(
    folder: Path, rows_by_table: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write each table round-robin across ``files`` Parquet files and return the folder path."""
    for table_name, rows in rows_by_table.items():
        for part in range(files):
            append_table_file(folder, table_name, rows[part::files])
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(table_path(str(folder), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


@cache
def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every test table, keyed by table name."""
    rng = random.Random(7)
    billings = _generate_billings(rng)
    bill_ids = [row[1] for row in billings if row[1] is not None]
    arrival_times = [
        datetime(2024, 4, 1) + timedelta(hours=rng.randrange(600)) for _ in range(400)
    ]
    return {
        "admissions": _generate_admissions(rng),
        "history_lines": list(enumerate(_lines(rng))),
        "incoming_lines": list(zip(range(0, 800, 2), _lines(rng), arrival_times)),
        "baseline_lines": list(enumerate(_generate_baseline_lines()))[::-1],
        "label_lines": list(enumerate(_generate_label_lines(rng))),
        "region_weights": REGION_WEIGHTS,
        "hospital_registry": HOSPITAL_REGISTRY,
        "billings": billings,
        "billing_corrections": _generate_corrections(rng, bill_ids),
        "audit_reviews": [
            (
                bill_id,
                date(2024, 1, rng.randint(1, 2)),
                rng.choice([True, False, False, None]),
            )
            for bill_id in rng.choices([*bill_ids[::4], -1], k=400)
        ],
        "region_factors": _generate_factors(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: Sequence
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.07 else default


def _generate_stay(rng: random.Random) -> tuple[str, date, float]:
    """Generate a skewed (region, date, amount): about a third share a month, many an amount."""
    amount = round(rng.lognormvariate(7, 1), 2)
    if rng.random() < 0.35:
        clustered_amount = 1500 + rng.randrange(40) / 100
        return (
            "North",
            date(2023, 5, rng.randint(1, 31)),
            rng.choice([amount, clustered_amount, 1500.0]),
        )
    region = rng.choice(REGIONS)
    amount_overrides = {"Flat": 18407.3, "Huge|Zone": 250_000.0 + rng.randrange(4)}
    return (
        region,
        date(*rng.choice(MONTHS), rng.randint(1, 28)),
        amount_overrides.get(region, amount),
    )


def _generate_billings(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(1200):
        region, admission_date, amount = _generate_stay(rng)
        delay = timedelta(
            days=rng.choice([0, 1, 5, 30, 45, 60, 400]), hours=rng.choice([0, 23])
        )
        discharge_date = admission_date + timedelta(
            days=rng.choice([-1, 0, 1, 1, 2, 3, 9, 40])
        )
        overrides = {
            "bill_id": _maybe_edge_case(
                rng, row_id * 5000 - 9000, [None, 1000, 1000, 6000]
            ),
            "patient_id": _maybe_edge_case(
                rng, rng.choice([1, rng.randrange(300)]), [None]
            ),
            "age": _maybe_edge_case(rng, rng.randrange(100), [None, -1, 999]),
            "gender": rng.choice(["Female", "Male", None]),
            "medical_condition": _maybe_edge_case(
                rng, rng.choice(["Flu", "Burns"]), [None, "flu", ""]
            ),
            "admission_type": _maybe_edge_case(
                rng, rng.choice(["Planned", "Urgent"]), [None]
            ),
            "insurer": rng.choice(["Fund", "O'Hara, Co", None]),
            "hospital": rng.choice(HOSPITALS),
            "region": _maybe_edge_case(rng, region, EDGE_CASE_REGIONS),
            "admission_date": _maybe_edge_case(
                rng, admission_date, [None, date(1970, 1, 1)]
            ),
            "discharge_date": _maybe_edge_case(rng, discharge_date, [None]),
            "received_at": datetime.combine(admission_date, time()) + delay,
        }
        rows.append(
            bill(row_id, _maybe_edge_case(rng, amount, EDGE_CASE_AMOUNTS), **overrides)
        )
    return rows


def _generate_corrections(rng: random.Random, bill_ids: list[int]) -> list[tuple]:
    rows = []
    for correction_id in range(250):
        region, admission_date, amount = _generate_stay(rng)
        rows.append(
            (
                correction_id,
                _maybe_edge_case(rng, rng.choice(bill_ids[::9]), [None, 7, 2**40]),
                _maybe_edge_case(
                    rng, rng.choice(["upsert", "upsert", "delete"]), [None, "UPSERT"]
                ),
                rng.choice(HOSPITALS),
                _maybe_edge_case(rng, region, EDGE_CASE_REGIONS),
                _maybe_edge_case(rng, admission_date, [None, date(2030, 1, 1)]),
                _maybe_edge_case(rng, amount, EDGE_CASE_AMOUNTS),
                datetime(2024, 9, rng.randint(7, 9)),
            )
        )
    return rows + rows[:20]


def _format_csv_field(value: str | None) -> str:
    text = value or ""
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def _lines(rng: random.Random) -> list[str]:
    valid_line = make_enriched_line("North", "2023-05-02", 10)
    lines = [
        "",
        " ",
        "," * 16,
        valid_line,
        valid_line,
        valid_line + ",a,b",
        valid_line.rpartition(",")[0],
        '"' + valid_line,
    ]
    lines += [
        make_enriched_line("Region", "Admission_date", "Amount"),
        valid_line.replace("North", '"North'),
    ]
    lines += [
        make_enriched_line("North", "2023-05-02", _format_csv_field(text))
        for text in INVALID_AMOUNT_STRINGS
    ]
    lines += [make_enriched_line("North", text, 5) for text in EDGE_CASE_DATE_STRINGS]
    while len(lines) < 400:
        region, admission_date, amount = _generate_stay(rng)
        first_field = rng.choice(FIRST_FIELDS)
        region = _format_csv_field(_maybe_edge_case(rng, region, EDGE_CASE_REGIONS))
        amount = _maybe_edge_case(rng, amount, VALID_AMOUNT_STRINGS)
        lines.append(
            make_enriched_line(region, str(admission_date), amount, first_field)
        )
    return lines


def _generate_baseline_lines() -> list[str]:
    return [
        "North,2023-05,1,1",
        " North\t, 2023-05 ,1.5e3,+400,revised",
        "North,2023-05,9",
        "",
        "# kept by hand",
        '"A, B",2023-01,900.1234567,0',
        "Sud-Été,2023-01,1000,500",
        "Sud-Été,2023-01,NaN,NaN",
        "Sud-Été,2023-03,1000,Infinity",
        "Sud-Été,2023-04,-Infinity,10",
        "Sud-Été,2023-12,1000,-300",
        "Flat,2022-12,18407.3,-0.0",
        ",,1,2",
    ]


def _generate_label_lines(rng: random.Random) -> list[str]:
    lines = [
        "Region,YearMonth,BillingAmount,ZScore,IsAnomaly",
        "",
        "North,2023-05,1,3",
        ",,,,true",
    ]
    lines += [
        '"North,2023-05,1,3,true',
        'North,2023-05,1,3,"true',
        "Lone,2023-05,1,3,true,extra",
    ]
    for _ in range(400):
        region, admission_date, amount = _generate_stay(rng)
        fields = (
            _format_csv_field(_maybe_edge_case(rng, region, EDGE_CASE_REGIONS)),
            _maybe_edge_case(rng, f"{admission_date:%Y-%m}", EDGE_CASE_MONTH_STRINGS),
            _format_csv_field(
                _maybe_edge_case(rng, str(amount), INVALID_AMOUNT_STRINGS)
            ),
            rng.choice(
                [
                    "0",
                    "2",
                    "-2.000000",
                    "0.5",
                    "-1.999999",
                    "2.000001",
                    "-7",
                    "NaN",
                    "?",
                ]
            ),
            rng.choice(
                ["true", "TRUE", " true\t", "false", "false", "false", "yes", "1", ""]
            ),
        )
        lines.append(",".join(fields))
    return lines


def _generate_admissions(rng: random.Random) -> list[tuple]:
    rows = []
    for hospital in RAW_HOSPITAL_NAMES + rng.choices(RAW_HOSPITAL_NAMES, k=250):
        _, admission_date, amount = _generate_stay(rng)
        row = rng.choices(EDGE_CASE_VALUES, k=15)
        row[5] = _maybe_edge_case(
            rng, str(admission_date), [None, *EDGE_CASE_DATE_STRINGS]
        )
        row[7] = hospital
        row[9] = _maybe_edge_case(
            rng, str(amount), [None, *INVALID_AMOUNT_STRINGS, *VALID_AMOUNT_STRINGS]
        )
        rows.append(tuple(row))
    return [*rows, *rows[:10], (None,) * 15]


def _generate_factors(rng: random.Random) -> list[tuple]:
    rows = [
        ("North", "constant", date(1960, 1, 1), 0.1),
        ("North", "once", date(2024, 8, 1), 1.0),
    ]
    for _ in range(80):
        valid_from = _maybe_edge_case(
            rng, date(*rng.choice(MONTHS), rng.choice([1, 1, 15])), [None]
        )
        factor_value = _maybe_edge_case(
            rng, round(rng.uniform(0, 50), 1), [None, math.nan, math.inf]
        )
        region = rng.choice([*REGIONS, "NORTH", None])
        rows.append((region, rng.choice(["smog", "income"]), valid_from, factor_value))
    return [*rows, *rows[:5], ("North", "future", date(2031, 1, 1), 1.0)]
