"""Small test tables full of edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliofit.schema import INPUTS, MODEL_FEATURES, TABLE_SCHEMAS

INF, NAN = math.inf, math.nan
START = datetime(2025, 2, 27, 22, 40, tzinfo=timezone.utc)

EDGE_CASE_NUMBERS = [
    " 55.20\t",
    "+5",
    ".5",
    "5.",
    "1e3",
    "-0",
    "1d",
    "1,5",
    "0x1F",
    "1e400",
    "٣",
    "N/A",
]
EDGE_CASE_NUMBERS += [
    " NA",
    "",
    "12 %",
    "1_000",
    "\x0112",
    "\u00a012",
    "9" * 400,
    "x" * 5000,
]

# Category levels that differ only in case or Unicode form, or need escaping in column names or SQL.
# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_LEVELS = [
    "a1",
    "A1 ",
    "\u00e9",
    "e\u0301",
    "a.b",
    "a`b",
    "it's",
    "${x}",
    "\\",
]
EDGE_CASE_LEVELS += ["\ufffd", "😀"]

EDGE_CASE_INPUTS = [
    dict.fromkeys(INPUTS),
    {"temperature": NAN, "voltage": -0.0, "error_code": "null"},
    {
        "irradiance": INF,
        "humidity": "-inf",
        "panel_age": -INF,
        "maintenance_count": -2.0,
    },
    {"irradiance": 3.0, "humidity": "140", "panel_age": 45.0},
    {"panel_age": -1.0},
    {"panel_age": 0.0, "pressure": "0"},
    {"voltage": INF, "current": 0.0},
    {"voltage": -4.0},
    {"current": -INF},
    {"module_temperature": -1.0, "wind_speed": "0"},
    {"module_temperature": -1.0, "wind_speed": "2"},
    {"module_temperature": -1.0, "wind_speed": "-2"},
    *(
        {"humidity": text, "wind_speed": text, "pressure": text}
        for text in EDGE_CASE_NUMBERS
    ),
    *({"string_id": level} for level in EDGE_CASE_LEVELS),
]


def inputs(seed: int) -> dict:
    """Generate realistic values for the 15 input columns."""
    rng = random.Random(seed)

    def sample_uniform(low, high):
        return round(rng.uniform(low, high), 2)

    return {
        "temperature": sample_uniform(-5, 40),
        "irradiance": sample_uniform(50, 1100),
        "humidity": str(sample_uniform(10, 95)),
        "panel_age": sample_uniform(1, 25),
        "maintenance_count": float(rng.randrange(8)),
        "soiling_ratio": sample_uniform(0.4, 1),
        "voltage": sample_uniform(20, 45),
        "current": sample_uniform(0.5, 6),
        "module_temperature": sample_uniform(5, 60),
        "cloud_coverage": sample_uniform(0, 100),
        "wind_speed": str(sample_uniform(0, 14)),
        "pressure": str(sample_uniform(1005, 1020)),
        "string_id": rng.choice(["A1", "B2", "C3"]),
        "error_code": rng.choice(["E00", "E01", None]),
        "installation_type": rng.choice(["fixed", "dual-axis", "NA"]),
    }


def reading(seed: int, **changes) -> dict:
    """Generate a reading whose efficiency depends on soiling ratio and panel age."""
    values = inputs(seed)
    noise = random.Random(-seed).gauss(0, 0.01)
    return {
        "panel_id": seed % 7,
        "measured_at": START + timedelta(minutes=37 * seed),
        **values,
        "efficiency": values["soiling_ratio"]
        - 0.005 * values["panel_age"]
        - 0.1
        + noise,
        **changes,
    }


def assign_row_ids(rows, id_column="row_id", start_id=1) -> list[dict]:
    """Return the rows with increasing, non-consecutive IDs."""
    return [{**row, id_column: start_id + 3 * index} for index, row in enumerate(rows)]


def panel_readings() -> list[dict]:
    rows = [reading(seed) for seed in range(400)]
    rows += [
        reading(400 + seed, **overrides)
        for seed, overrides in enumerate(EDGE_CASE_INPUTS)
    ]
    rows += [
        reading(500, efficiency=label) for label in (None, NAN, INF, -0.0, 0.0, 0.4)
    ]
    rows += [reading(501, humidity=text) for text in ("55.2", " 55.20", "5.52e1")]
    rows += [reading(502, panel_id=None, measured_at=None)] * 2
    rows += [
        reading(503, measured_at=datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc))
    ]
    rows += [reading(7)] * 200
    random.Random(0).shuffle(rows)
    return [
        *assign_row_ids(rows),
        reading(504, row_id=-(2**63)),
        reading(505, row_id=2**63 - 1),
    ]


def scoring_readings() -> list[dict]:
    batches = {
        1: [reading(seed) for seed in range(600, 680)],
        2: [
            reading(700 + seed, **overrides)
            for seed, overrides in enumerate(EDGE_CASE_INPUTS)
        ],
        3: [reading(800, voltage=-3.0)],
        4: [
            reading(801, voltage=voltage)
            for voltage in (-1.0, 30.0, 30.0, 30.0, 10.0, 12.0)
        ],
        5: [reading(802, note=note) for note in (None, None, "", "NA", "ü " * 3000)],
        6: [
            reading(803, voltage=None, current=-1.0),
            reading(804, voltage=None, current=-3.0),
        ],
        -7: [
            reading(600),
            reading(805, string_id="Z9", panel_id=None),
            reading(806, panel_id=99),
        ],
        8: [
            reading(807, measured_at=None, error_code="e00"),
            reading(806, panel_id=99),
        ],
    }
    return assign_row_ids(
        {**row, "batch_id": batch_id}
        for batch_id, rows in batches.items()
        for row in rows
    )


def make_upload_files() -> dict[int, list[str]]:
    """Return the lines of each CSV file, keyed by file ID."""
    valid_lines = [",".join(["id", *INPUTS])]
    for seed in range(40):
        fields = (
            "" if value is None else str(value) for value in inputs(seed).values()
        )
        valid_lines.append(",".join([f"{seed:03}", *fields]))
    files = [
        valid_lines,
        [
            "\ufeff",
            " \t\r",
            '\ufeff"voltage",id\r',
            "31,007\r",
            "",
            "-2,\r",
            "voltage,id",
            "29",
        ],
        ["voltage,current", "-1,1", "30,2", "30,2", "30.0,2", "10,2", "12,-0"],
        [
            'id,Voltage,voltage,voltage,"a""b",,x,x',
            '"a,""b""",1,"2",3',
            "NA,,NA",
            '"",, 5 ',
        ],
        ["string_id,error_code", '"A""1",E00', '"NA", E00', ",", "😀,é\r\r"],
        ["id,voltage", "1,30", "2,30,surplus"],
        ["id,voltage", '"1,30', '1,3"0', '"1"x,30', ' "1",30', '1,"', "1,30"],
        ['id,"voltage', "1,30"],
        ["id,voltage"],
        ["", "  "],
        ["other", "value"],
    ]
    return dict(enumerate(files, 1))


def upload_lines() -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in make_upload_files().items()
        for line_no, line in enumerate(lines, 1)
    ]


VALID_PAYLOADS = [
    json.dumps(inputs(1)),
    json.dumps([inputs(1)]),
    json.dumps([inputs(seed) for seed in range(30)]),
    json.dumps([{"voltage": voltage} for voltage in (-1, 30, "30", 30.0, 10, 12)]),
    "{}",
    " [ {} ,\n{} ] ",
    '{"voltage": -3, "current": -0.0, "Voltage": 5, "extra": {"voltage": 9}}',
    '{"voltage": 1, "voltage": 2, "current": 1, "current": null, "string_id": "a", "string_id": 1}',
    '{"voltage": true, "current": [1], "pressure": {}, "humidity": " 5 ", "panel_age": "inf"}',
    '{"string_id": 5, "error_code": "NA", "installation_type": "", "volt\\u0061ge": 1E2}',
    '{"string_id": ["A1"], "error_code": null, "installation_type": "dual-\\u0061xis"}',
    '{"voltage": 123456789012345678901234567890, "current": 0.1234567890123456789012}',
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "[1]",
    "[{}, null]",
    "[{}, 1]",
]
INVALID_PAYLOADS += [
    "[[{}]]",
    '[{}, ""]',
    '{"voltage": 1',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "[{}]]",
]
INVALID_PAYLOADS += [
    "{'voltage': 1}",
    "{voltage: 1}",
    '{"voltage": NaN}',
    '{"voltage": 01}',
]
INVALID_PAYLOADS += [
    '{"voltage": 1,}',
    "[{},]",
    '{"a": +1}',
    '{"a": .5}',
    '{"a": "\t"}',
    "{} // c",
]


def scoring_requests() -> list[dict]:
    payloads = enumerate(VALID_PAYLOADS + INVALID_PAYLOADS)
    rows = [
        {"received_at": START + timedelta(hours=i), "payload": text}
        for i, text in payloads
    ]
    rows = assign_row_ids(rows, "request_id")
    return rows + rows[::5]


def logged_predictions() -> list[dict]:
    rng = random.Random(1)
    row_ids = [row["row_id"] for row in panel_readings()]

    def make_entry(model_name, held_out, row_id, predicted, hours=0):
        return {
            "model_name": model_name,
            "held_out": held_out,
            "row_id": row_id,
            "scored_at": START + timedelta(hours=hours),
            "predicted": predicted,
        }

    rows = [
        make_entry("big", held_out, row_id, rng.random(), rng.randrange(72))
        for held_out in (False, True)
        for row_id in row_ids[:333]
    ]
    rows += [
        make_entry("Big", False, row_id, rng.choice([0.0, -0.0, 0.5]))
        for row_id in row_ids[:37]
    ]
    rows += [
        make_entry("held/out=only", True, row_id, rng.random())
        for row_id in row_ids[:7]
    ]
    rows += [make_entry("too few", True, row_id, 0.5) for row_id in row_ids[:4]]
    rows += [
        make_entry("", False, row_ids[0], 0.25),
        make_entry("no reading", False, 2, 0.5),
    ]
    for row_id, invalid_value in zip(row_ids, (None, NAN, INF)):
        rows += [
            make_entry("big", True, row_id, 0.5, 99),
            make_entry("big", True, row_id, invalid_value, 99),
        ]
    rows += [
        make_entry("big", False, row_ids[9], rng.random(), -hours)
        for hours in range(300)
    ]
    rows = assign_row_ids(rows, "log_id")
    return rows + rows[::9]


def make_saved_artifacts() -> dict[str, list[dict]]:
    rng = random.Random(2)
    scaling = [
        {
            "feature": name,
            "lower_bound": -2.0,
            "upper_bound": 900.0,
            "center": 4.0,
            "scale": 16.0,
        }
        | {"valid_median": 33.0 if name == "voltage" else None}
        for name in MODEL_FEATURES
    ]
    levels = [
        ("error_code", "E00"),
        ("installation_type", "dual-axis"),
        ("string_id", ""),
    ]
    levels += [("string_id", "A1"), ("string_id", "a1"), ("string_id", "it's")]
    indicators = [
        {
            "feature": f"{category}_{level}",
            "category": category,
            "category_level": level,
        }
        for category, level in levels
    ]
    features = [
        *MODEL_FEATURES,
        *(row["feature"] for row in indicators),
        "retired_sensor",
    ]

    def generate_subtree(node_no):
        is_leaf = node_no >= 16 or (node_no > 1 and rng.random() < 0.2)
        feature = (
            None if is_leaf else rng.choice([*features, *["voltage", "current"] * 4])
        )
        threshold = rng.choice([-0.25, 0.0, rng.uniform(-0.4, 2)])
        value = rng.uniform(-0.1, 0.1)
        yield {
            "node_no": node_no,
            "feature": feature,
            "threshold": threshold,
            "node_value": value,
        }
        for child in () if is_leaf else (2 * node_no, 2 * node_no + 1):
            if rng.random() < 0.95:
                yield from generate_subtree(child)

    tree_numbers = {"best_model": range(1, 13), "mixed": (1, 2, 5), "orphan": (1,)}
    nodes = [
        {"model_name": name, "tree_no": tree_no, **node}
        for name, numbers in tree_numbers.items()
        for tree_no in numbers
        for node in generate_subtree(1)
    ]
    weights = [
        {"feature": name, "weight": rng.uniform(-0.01, 0.01)} for name in features
    ]
    settings = {
        "n_trees": 12,
        "learning_rate": 0.3,
        "max_depth": 2,
        "l1": 0.1,
        "l2": 2.0,
    }
    settings |= {"row_share": 0.8, "column_share": 0.9}
    models = [
        {
            "model_name": "best_model",
            "base_score": 0.5,
            "weights": [],
            "parameters": settings,
        },
        {"model_name": "linear", "base_score": 0.4, "weights": weights},
        {"model_name": "mixed", "base_score": 0.3, "weights": weights[-9:]},
        {"model_name": "it's constant", "base_score": 0.2, "weights": []},
    ]
    return {
        "saved_scaling": scaling,
        "saved_indicators": indicators,
        "saved_models": models,
        "model_nodes": nodes,
    }


def make_all_tables() -> dict[str, list[dict]]:
    """Return the rows of every table in a data directory, keyed by table name."""
    return {
        "panel_readings": panel_readings(),
        "scoring_readings": scoring_readings(),
        "upload_lines": upload_lines(),
        "scoring_requests": scoring_requests(),
        "logged_predictions": logged_predictions(),
        **make_saved_artifacts(),
    }


def write_table(
    table_dir: Path, table_name: str, rows: list[dict], n_files: int = 3
) -> None:
    """Shuffle the rows and append them to the table directory as new Parquet files."""
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    shuffled = random.Random(3).sample(rows, len(rows))
    n_existing_files = len(list(table_dir.iterdir()))
    for part in range(n_files):
        table = pa.Table.from_pylist(shuffled[part::n_files], schema)
        pq.write_table(table, table_dir / f"{n_existing_files + part}.parquet")


def stop(*_) -> None:
    """Simulate a job interruption when patched in for a pipeline step."""
    raise InterruptedError("made-up stop")
