"""Small source tables covering the edge cases that real data may contain.

All rows are synthetic test data, including the deliberately malformed CSV lines.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segmentry.plans.common_sql import parse_schema_types
from segmentry.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "0400",
    "40E2",
    "a",
    "A",
    "a ",
    'x,"y"\\',
    "l1\r\nl2",
    "é",
    "é",
    "￮",
    "😀",
]
DAYS = [
    date(2016, 12, 31),
    date(2017, 1, 1),
    date(2017, 6, 5),
    date(2017, 12, 31),
    date(2018, 1, 1),
]

Rows = list[dict]


def write(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name in SCHEMAS:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_file(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a Parquet file using the named source table's schema."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in parse_schema_types(SCHEMAS[table_name]).items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def build(size: int = 400, seed: int = 7) -> dict[str, Rows]:
    """Generate the source tables, with on the order of ``size`` rows per non-lookup table."""
    rng = random.Random(seed)

    def sample_value(values: Sequence, null_rate: float = 0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_amount(scale: float, null_rate: float = 0.06):
        typical = round(rng.lognormvariate(0, 0.6) * scale, 2)
        return sample_value(
            [typical] * 30 + [0.0, scale, scale, -scale, 90 * scale], null_rate
        )

    return {
        "properties_2017": [
            _make_property(i, sample_value, sample_amount) for i in range(size)
        ],
        "predictions_2017": _make_transactions(size, rng, sample_value),
        "unique_properties": [
            {"parcelid": 2**33 + i} for i in range(size // 10, size + 5)
        ],
        **_make_lookup_tables(),
        "mall_customers": [
            {
                "customer_id": 3 * i - 20,
                "gender": sample_value(["Female", "Male"] * 30 + TEXTS),
                "age": sample_value([30] * 20 + [*range(18, 70), 117]),
                "annual_income": sample_value([65] * 40 + [*range(15, 130), 900]),
                "spending_score": sample_value([50] * 40 + [*range(1, 101)]),
            }
            for i in range(size)
        ],
        "restaurant_tips": [
            {
                "bill_id": i,
                "total_bill": sample_value([sample_amount(20.0)] * 20 + [math.nan]),
                "tip": sample_value(
                    [sample_amount(3.0)] * 10 + [2.0, 2.0, 0.0, -0.0, math.nan]
                ),
                "sex": sample_value(["Male", "Female"] * 9 + ["male", " Female"]),
                "smoker": sample_value(["Yes", "No"] * 9 + ["?", ""]),
                "day_name": sample_value(["Thur", "Fri", "Sat", "Sun", "Mon"]),
                "meal_time": sample_value(["Dinner", "Dinner", ""]),
                "diners": sample_value([2] * 14 + [1, 4, 4, 12]),
            }
            for i in range(size)
        ],
        "flowers": [
            {
                "flower_id": i,
                "sepal_length": sample_value(
                    [round(rng.gauss(5 + i % 3, 0.3), 1)] * 30 + [math.nan]
                ),
                "sepal_width": sample_value(
                    [round(rng.gauss(3, 0.4), 1)] * 30 + [math.nan]
                ),
                "petal_length": sample_value(
                    [round(rng.gauss(1 + 2 * (i % 3), 0.3), 1)]
                ),
                "petal_width": sample_value([0.1]),
            }
            for i in range(size)
        ],
        "period_csv": _make_period_lines(size, rng),
    }


def _make_property(i: int, sample_value, sample_amount) -> dict:
    keys = {"id": 7 * i - 50, "parcelid": 2**33 + i}
    if i % 50 == 49:
        return keys
    sparse_defaults = {
        column: sample_value(
            {"bigint": [1, 2, 3, 99], "double": [1.0, 1.0, 2.5], "string": TEXTS}[
                dtype
            ],
            0.8,
        )
        for column, dtype in parse_schema_types(SCHEMAS["properties_2017"]).items()
    }
    return (
        sparse_defaults
        | keys
        | {
            "fips": sample_value([6037] * 8 + [6059] * 6 + [6111] * 3 + [6999]),
            "latitude": sample_value(range(33_000_000, 34_000_000), 0.03 if i else 0),
            "longitude": sample_value(
                range(-119_000_000, -118_000_000), 0.03 if i else 0
            ),
            "bathroomcnt": sample_value([0.0, 1.0, 1.5, 2.0, 2.0, 2.5, 7.0, 8.0, 40.0]),
            "bedroomcnt": sample_value([0.0, 1.0, 3.0, 3.0, 4.0, 5.0, 7.0, 9.0, 10.0]),
            "roomcnt": sample_value([0.0, 0.0, 5.0, 6.5]),
            "unitcnt": sample_value([1.0] * 20 + [2.0], 0.3),
            "fullbathcnt": sample_value([1.0, 2.0]),
            "calculatedfinishedsquarefeet": sample_value(
                [sample_amount(2500.0)] * 9 + [4200.0, 4200.5, 7000.0]
            ),
            "lotsizesquarefeet": sample_amount(6000.0),
            "structuretaxvaluedollarcnt": sample_amount(150_000.0),
            "landtaxvaluedollarcnt": sample_amount(200_000.0),
            "taxvaluedollarcnt": sample_amount(350_000.0),
            "taxamount": sample_amount(4000.0),
            "rawcensustractandblock": sample_value([60371000.001] * 9 + [60371000.002]),
            "censustractandblock": sample_value(
                range(60371000001000, 60371000901000, 10_000)
            ),
            "yearbuilt": sample_value(
                [1890, 1940, 1941, 1960, 1975, 1980, 2000, 2016, 2020, 2021]
            ),
            "assessmentyear": sample_value([2016]),
            "regionidzip": sample_value(
                [96000] * 9 + [*range(96001, 96020), 97000 + i, 399675]
            ),
            "regionidcity": sample_value([9, 10, 100]),
            "regionidcounty": sample_value([1286, 3101]),
            "propertylandusetypeid": sample_value([261, 261, 261, 266, 1, 2, 3, 99]),
            "heatingorsystemtypeid": sample_value([1, 2, 3, 4, 5, 99], 0.3),
            "propertycountylandusecode": sample_value(TEXTS),
            "propertyzoningdesc": sample_value(TEXTS + [f"zone {i}"] * 5, 0.3),
            "poolcnt": sample_value([0.1], 0.7),
            "basementsqft": None,
            "yardbuildingsqft26": 12.0 if i == 1 else None,
        }
    )


def _make_transactions(size: int, rng: random.Random, sample_value) -> Rows:
    """Generate skewed sales: a third share one parcel, and one sale is duplicated many times."""
    rows = [
        {
            "id": 2**34 + i,
            "parcelid": (
                2**33
                if i % 3 == 0
                else sample_value(range(2**33 + 1, 2**33 + size + 9), 0.02)
            ),
            "logerror": sample_value(
                [rng.gauss(0.02, 0.1)] * 8 + [0.1, rng.gauss(0, 2)]
            ),
            "transactiondate": sample_value(
                DAYS[:4] if i % 3 == 0 else DAYS + DAYS[1:4] * 4
            ),
        }
        for i in range(size * 2)
    ]
    return rows + rng.sample(rows, size // 10) + rows[1:2] * (size // 4)


def _make_lookup_tables() -> dict[str, Rows]:
    descriptions = {
        1: "None",
        2: None,
        3: 'Poêle, "old"',
        4: "Same",
        5: "Same",
        261: "House",
        266: "flat",
    }
    tables = {
        f"{name}type": [
            {f"{name}typeid": code, f"{name}desc": text}
            for code, text in descriptions.items()
        ]
        for name in ("airconditioning", "heatingorsystem", "propertylanduse")
    }
    tables["structure_codes"] = [
        {"codelist": name, "typeid": code, "typedesc": f"{name} {code}"}
        for name in ("architecturalstyle", "buildingclass", "story", "typeconstruction")
        for code in (1, 2)
    ]
    return tables


def _make_period_lines(size: int, rng: random.Random) -> Rows:
    numeric_edge_cases = [
        "",
        "NA",
        "na",
        "1e3",
        "-2E-2",
        "1e999",
        "+1",
        ".5",
        "5.",
        "1d",
        " 1",
        "NaN",
        "٣",
        "1\n",
        "-0",
    ]
    malformed_lines = [
        "",
        "\r",
        "\r\r",
        "x,time,group",
        "x,time,group\r",
        "1;one;a",
        "1,one",
        "1,one,a,",
        ",,",
    ]
    lines = malformed_lines + [f"{number},one,a" for number in numeric_edge_cases]
    for _ in range(size):
        time = rng.choice(["one", "two"] * 9 + ["", "One", "1"])
        group = rng.choice(["a", "b", "a\r"] * 5 + ["", "B", "b\r\r"])
        lines.append(f"{rng.gauss(50, 9):.1f},{time},{group}")
    return [
        {"line_id": i, "file_name": f"{i // 99}.csv", "line_text": line}
        for i, line in enumerate(lines)
    ]
