"""Generate a small snapshot of edge cases. All data, including corrupted text, is synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from punctual.schemas import CAUSE_DELAYS, FLIGHT_COLUMNS, NUMBER_COLUMNS
from punctual.sources.snapshot import PREVIOUS_RUN_TIME, TABLES
from tests.samples import INF, NAN, jan_timestamp, write_table

FILE_NAMES = [
    "a.csv",
    "A.csv",
    "a .csv",
    "b+c%20d.csv",
    "o'clock [1].csv",
    "zażółć.csv",
    "_hidden.csv",
    "2018",
    "c.CSV",
    "{x},*.csv",
    "😀.csv",
    "ｚ.csv",
]
CARRIERS = ["AA", "AA", "AA", "aa", "AA ", "", "BB", None]
AIRPORTS = ["QAA", "QAA", "QAA", "QBB", "QBB", "qbb", "", None]
DAYS = [
    *[date(2017, 12, 30) + timedelta(days) for days in range(5)],
    *[date(2018, 6, day) for day in (1, 2, 3, 30)],
    date(2017, 6, 1),
    date(2014, 2, 28),
    None,
]
DELAYS = [-7.0, 0.0, 0.0, 14.0, 14.9, 15.0, 15.0, 31.5, 31.5, 60.0, 60.0, 400.0, None]
GOOD_NUMBERS = [
    "0.0",
    "1.0",
    "12",
    " 12.0 ",
    "+7.0",
    "003",
    "1.2e1",
    "-.5",
    "5.",
    "1E-3",
    None,
]
BAD_NUMBERS = [
    " ",
    "abc",
    "12,5",
    "NaN",
    "-inf",
    "1d",
    "0x1p3",
    "1e999",
    "1e",
    ".",
    "1 2",
    "１２",
]
BAD_NUMBERS += ["−5.0", "12 min", "NULL", "1,250"]
GOOD_DATES = ["2018-06-01", "2018-07-31", "2019-01-01", "2020-02-29", None]
BAD_DATES = [
    "2018/07/02",
    "2019-02-30",
    "2018-7-2",
    " 2018-07-02",
    "2018-07-02T10",
    "0000-01-01",
]
BAD_DATES += ["20180702", "07/02/2018", "2018-07-02 00:00:00", " "]
CLOCK_TIMES = ["545", "545.0", "0", "2400", "2401", "-5", "n/a", None]
TIMESTAMPS = [
    jan_timestamp(2),
    jan_timestamp(2, 1),
    PREVIOUS_RUN_TIME,
    jan_timestamp(15, 1 / 60e6),
    jan_timestamp(20),
    jan_timestamp(20, 1439.99),
]

HEADERS = [
    [*map(str.upper, FLIGHT_COLUMNS), "Unnamed: 27"],
    sorted(FLIGHT_COLUMNS),
    [
        "FL_DATE",
        "Tail.Num",
        "op_carrier",
        "ORIGIN",
        "DEST",
        "DEP_DELAY",
        "",
        "a,b",
        "_source_file",
    ],
    ["OP_CARRIER", "FL_DATE", "flight_year", "FLIGHT_MONTH", "Never Filled", " ORIGIN"],
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "12",
    '{"event_id": "e", "file_name": "a.c',
    '[{"event_id": "e", "file_name": "a.csv"}]',
    '{"event_id": "e", "file_name": "a.csv"} and more',
    '{"event_id": "e", "file_name": "a.csv"},{"event_id": 1}',
    "{'event_id': 'e', 'file_name': 'a.csv'}",
    "{}",
    '{"EVENT_ID": "e", "file_name": "a.csv"}',
    '{"event_id": 7, "file_name": "a.csv"}',
    '{"event_id": "", "file_name": "a.csv"}',
    '{"event_id": "e", "file_name": null}',
    '{"event_id": "e", "file_name": {"name": "a.csv"}}',
]


def _choose_value(
    rng: Random, edge_case_rate: float, edge_cases: list, normal_values: list
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else normal_values)


def _random_raw_row(rng: Random) -> dict:
    row = {
        name: _choose_value(rng, 0.2, BAD_NUMBERS, GOOD_NUMBERS)
        for name in FLIGHT_COLUMNS
    }
    row |= {
        name: _choose_value(rng, 0.03, BAD_NUMBERS, GOOD_NUMBERS)
        for name in NUMBER_COLUMNS
    }
    return row | {
        "fl_date": _choose_value(rng, 0.1, BAD_DATES, GOOD_DATES),
        "op_carrier": rng.choice(CARRIERS),
        "op_carrier_fl_num": rng.choice(["1", "1", "1", "01", None]),
        "origin": rng.choice(AIRPORTS),
        "dest": rng.choice(AIRPORTS),
        "crs_dep_time": rng.choice(CLOCK_TIMES),
        "cancellation_code": rng.choice([*"ABCDa", "fog, " * 1200, None]),
    }


def _random_silver_row(rng: Random) -> dict:
    delay_columns = ["dep_delay", "arr_delay", *CAUSE_DELAYS]
    row = _random_raw_row(rng)
    row |= {
        name: _choose_value(rng, 0.01, [NAN, INF, -INF], DELAYS)
        for name in delay_columns
    }
    row |= {name: row[name] or 0.0 for name in CAUSE_DELAYS}
    for flag in ("cancelled", "diverted"):
        row[flag] = _choose_value(
            rng, 0.04, [2.0, 0.5, NAN, None], [0.0, 0.0, 0.0, 1.0]
        )
    return row | {
        "fl_date": rng.choice(DAYS),
        "_source_file": rng.choice(FILE_NAMES[:8]),
        "_ingested_at": jan_timestamp(1),
        "_transformed_at": rng.choice(TIMESTAMPS),
    }


def _csv_line(fields: list, quote_all: bool) -> str:
    texts = [field or "" for field in fields]
    return ",".join(f'"{text}"' if quote_all or "," in text else text for text in texts)


def _random_file_lines(rng: Random, file_index: int) -> list[str]:
    columns = HEADERS[file_index % len(HEADERS)]
    quote_all = file_index % 3 == 0
    header = _csv_line(columns, quote_all)
    lines = [header, "", "   ", "\t", "# a stray note", ",,,"]
    for _ in range(20):
        row = _random_raw_row(rng) | {"never filled": None}
        fields = [
            row.get(name.lower(), rng.choice(["x", " y", None])) for name in columns
        ]
        output_fields = _choose_value(
            rng, 0.2, [fields[:3], [*fields, "surplus"]], [fields]
        )
        lines.append(_csv_line(output_fields, quote_all))
    rng.shuffle(lines)
    return ["  "] * (file_index % 2) + [header, *lines]


def _random_landing(rng: Random) -> tuple[list[dict], list[dict]]:
    lines_by_path = {
        f"/in/{name}": _random_file_lines(rng, index)
        for index, name in enumerate(FILE_NAMES)
    }
    base_lines = lines_by_path["/in/a.csv"]
    lines_by_path |= {
        "/resend/a.csv": _random_file_lines(rng, 1),
        "/in/copy.csv": base_lines,
        "/in/swapped.csv": [base_lines[0], *reversed(base_lines[1:])],
        "/in/header only.csv": base_lines[:1],
        "/in/blank.csv": ["", " "],
        "/in/empty.csv": [],
    }
    files, lines = [], []
    for file_id, (path, content) in enumerate(lines_by_path.items(), start=-2):
        files.append(
            {
                "file_id": file_id,
                "source_path": path,
                "file_name": path.rpartition("/")[2],
                "file_size": sum(map(len, content)),
                "modified_at": rng.choice(TIMESTAMPS),
                "listed_at": jan_timestamp(21 + file_id % 3),
            }
        )
        line_no_step = 40_000 if file_id % 4 == 3 else 1
        lines += [
            {
                "file_id": file_id,
                "line_no": 1 + line_no_step * position,
                "line_text": text,
            }
            for position, text in enumerate(content)
        ]
    return files, lines


def _random_messages(rng: Random) -> list[dict]:
    file_names = [
        *FILE_NAMES[1:],
        " a.csv ",
        "/resend/a.csv",
        "gone.csv",
        "empty.csv",
        " ",
    ]
    events = [
        {
            "event_id": rng.choice(
                [f"{file_name}:1", f"{file_name}_1", f"{file_name}:2"]
            ),
            "file_name": file_name,
            "source_path": rng.choice(["/in", "", 5, None]),
            "created_at": rng.choice(
                [1704067200, 1704070799, 1704070800, -1, 1.5, "7", None]
            ),
        }
        for file_name in rng.choices(file_names, k=120)
    ]
    payloads = [*BAD_PAYLOADS, *map(json.dumps, events)]
    rng.shuffle(payloads)
    return [
        {
            "msg_offset": 3 * index,
            "msg_time": jan_timestamp(2, index // 2 * 2.5 - 60),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def _random_log(rng: Random, file_names: list[str]) -> list[dict]:
    return [
        {"file_name": name, "processed_at": rng.choice([*TIMESTAMPS, None])}
        for name in file_names
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return each table's rows in random order. A third of the silver rows duplicate one row."""
    rng = Random(seed)
    files, lines = _random_landing(rng)
    lineage = [
        {"_source_file": name, "_ingested_at": jan_timestamp(1)}
        for name in FILE_NAMES[2:10]
    ]
    bronze_rows = [_random_raw_row(rng) | rng.choice(lineage) for _ in range(300)]
    silver_rows = [_random_silver_row(rng) for _ in range(700)]
    tables = {
        "landing_files": files,
        "landing_lines": lines,
        "bronze_flights": [
            *bronze_rows,
            *[row | {"_ingested_at": jan_timestamp(2)} for row in bronze_rows[:3]],
            {
                "dep_delay": "NaN",
                "_source_file": "nearly clean.csv",
                "_ingested_at": jan_timestamp(1),
            },
        ],
        "silver_flights": silver_rows + silver_rows[:50] + silver_rows[:1] * 375,
        "bronze_files_log": _random_log(
            rng, [*FILE_NAMES[4:9], "no rows.csv", "nearly clean.csv"]
        ),
        "silver_files_log": _random_log(
            rng, [*FILE_NAMES[:2], *FILE_NAMES[3:5], "empty.csv", "retired.csv"]
        ),
        "gold_files_log": _random_log(
            rng, [FILE_NAMES[0], FILE_NAMES[7], "only in gold.csv"]
        ),
        "ingest_requests": _random_messages(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every snapshot table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        write_table(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return output_dir
