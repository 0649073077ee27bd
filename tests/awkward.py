"""Small input tables covering the edge cases that jobs must handle.

All data is synthetic, including the corrupt files and malformed routing responses.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from roadpulse.plans.requests import COUNT_COLUMNS
from tests.support import write_table

# Shortly before daylight saving time began in North America, so some timestamps fall in the DST gap.
START = datetime(2024, 3, 8, 20)
HOUR = timedelta(hours=1)
HEADER = "DateTime,Junction,Vehicles,ID"


def readings() -> list[tuple]:
    rng, ids, rows = random.Random(1), count(1000), []

    def add_readings(junction, times, counts):
        rows.extend(
            (next(ids), time, junction, vehicles)
            for time, vehicles in zip(times, counts)
        )

    def hourly(n):
        return [START + step * HOUR for step in range(n)]

    # A hot key with duplicate timestamps, fractional seconds, and runs of nulls at its start, middle and end.
    offsets = [
        timedelta(minutes=20 * rng.randrange(150), seconds=rng.choice([0, 0, 0.75]))
        for _ in range(260)
    ]
    valid = [rng.randrange(90) for _ in range(60)]
    mixed = [rng.choice([None, -1, 7, 40, 64]) for _ in range(70)]
    add_readings(
        1,
        sorted(START + offset for offset in offsets),
        [None] * 30 + valid + [None] * 70 + mixed + [None] * 30,
    )
    add_readings(1, [None] * 25, [None] * 25)
    add_readings(2, hourly(60), [rng.randrange(200) for _ in range(60)])
    add_readings(2, [None, None], [999, 3])
    add_readings(3, hourly(9), [0] * 9)
    add_readings(4, hourly(9), [None] * 9)
    add_readings(5, hourly(12), [7] * 12)
    add_readings(6, hourly(4), [-1, -3, -1, -2])
    add_readings(7, hourly(1), [12])
    # Slot means of exactly 3/5 and 4/5, which are sensitive to floating-point summation error.
    add_readings(
        8,
        [START + 4 * HOUR] * 3 + [START + 10 * HOUR] * 3 + [START],
        [7, 7, 4, 7, 7, 10, 10],
    )
    add_readings(
        9,
        [START + step * step * 40 * HOUR for step in range(8)],
        [5, 0, None, 9, 9, 2, None, 4],
    )
    add_readings(2**40, hourly(8), range(8))
    add_readings(-1, hourly(2), [3, 4])
    add_readings(
        None, hourly(40) + [None], [rng.choice([None, 5, 300]) for _ in range(41)]
    )

    # Shuffle IDs so they are uncorrelated with time, and duplicate one row until it is a fifth of the table.
    shuffled_ids = rng.sample([row[0] for row in rows], len(rows))
    rows = [(reading_id, *row[1:]) for reading_id, row in zip(shuffled_ids, rows)]
    rows += rng.sample(rows, 30) + [rows[310]] * 120
    rng.shuffle(rows)
    return rows


def reading_files() -> list[tuple]:
    def make_lines(junction, n, first_id):
        return [
            f"{START + step * HOUR},{junction},{step * 7 % 50},{first_id + step}"
            for step in range(n)
        ]

    time = "2024-03-10 02:30:00"
    invalid_times = [
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 01:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed_times = [
        "2024-3-10 01:00:00",
        "2024-03-10T01:00:00",
        "2024-03-10",
        f"{time} ",
        f"{time}.5",
        "yesterday",
    ]
    bad_numbers = [
        "+5",
        " 5",
        "5 ",
        "5.0",
        "1e3",
        "-",
        "٥",
        "nan",
        str(2**63),
        'a"b',
        "5\r6",
    ]
    invalid_lines = [
        *(f"{bad},1,5,1" for bad in invalid_times + malformed_times),
        *(f"{time},1,{bad},1" for bad in bad_numbers),
        *(f"{time},J1,5,1", f"{time},1,5,x", HEADER, "bad,bad,bad,bad"),
        *(
            f"{time},1,5",
            f"{time},1,5,1,",
            f'{time},1,"5,1',
            f'{time},1,"5"6,1',
            ",",
            " ",
        ),
    ]
    valid_edge_cases = [
        ",,,",
        "NaN,NaN,NaN,NaN",
        '"","","",""',
        f"{time},007,-0,{-(2**63)}",
        "",
        ",1,5,77",
        ",1,6,77",
    ]
    special_filenames = ["_hidden.csv", ".dot", "a:b+c%20[1].csv", "été.csv", "x.gz"]
    contents = {
        "long.csv": "\n".join([HEADER, *make_lines(1, 300, 5000)]) + "\n",
        "windows.csv": "\ufeff"
        + "\r\n".join([HEADER, *make_lines(2, 90, 6000), "", *make_lines(2, 2, 6000)]),
        "recount.csv": "\n".join([HEADER, *make_lines(3, 450, 1000)[::3]]) + "\n",
        "Recount again.csv": "\n".join([HEADER, *make_lines(4, 20, 1000), ",,,1030"]),
        "faults.csv": "\n".join([HEADER, *invalid_lines, *valid_edge_cases]) + "\n\n",
        "no_id.csv": f"DateTime,Junction,Vehicles\n{time},5,8\n{time},5,8\n",
        "no_id_twin.csv": f"DateTime,Junction,Vehicles\n{time},5,8\n{time},5,8\n",
        "reordered.csv": (
            f'"Vehicles",Note,ID,"Junction",DateTime,Vehicles\n3,"a, ""b""",9,6,{time},x\n4,,10,6,"{time}",1.5\n'
        ),
        "misnamed.csv": f"DateTime,Junction,vehicles\n{time},1,2.5\n{time},1\n",
        "blank_header.csv": f"\n{HEADER}\nword\n",
        "open_header.csv": f'DateTime,Junction,"Vehicles\n{time},1,5\n',
        "stray_return.csv": f"{HEADER}\r\n{time},1,5,88\r",
        "two_marks.csv": f"\ufeff\ufeff{HEADER}\n{time},1,5,89\n",
        "empty.csv": "",
        "mark_only.csv": "\ufeff",
        "header_only.csv": HEADER,
        **{
            name: f"{HEADER}\n{time},7,{n},4242\n"
            for n, name in enumerate(special_filenames)
        },
    }
    return [
        (name, START + i % 4 * 300 * HOUR, text)
        for i, (name, text) in enumerate(contents.items())
    ]


JUNCTION_LOCATIONS = [
    ("J1", [41.5, -87.25]),
    ("J2", [-120.0, 35.0]),
    ("J3", None),
    ("J4", []),
    ("J5", [12.0]),
    ("J6", [1.0, 2.0, 3.0]),
    ("J8", [None, 4.0]),
    ("J77", [5.0, None]),
    ("J78", [6.0, 7.0]),
    (f"J{2**40}", [8.0, 9.0]),
]


def requests() -> list[tuple]:
    rng = random.Random(2)
    codes = (
        ["J1"] * 12
        + ["J2"] * 6
        + ["J3", "J4", "J5", "J6", "J7", "J8", "J9", "J77", f"J{2**40}"]
    )
    codes += [None, "", "J", "j1", "J01", "J1 ", "J1\n", "J-1", "J１", "J" + "9" * 20]
    slots = ["Morning", "Afternoon", "Evening", "Night"] * 6
    slots += [None, "", "night", "Night ", "é", "é", "～", "\U0001f319"]

    def random_count():
        return (
            rng.choice([None, None, 0, 500, -1, 501, 2**31 - 1])
            if rng.random() < 0.08
            else rng.randrange(120)
        )

    def random_time():
        return (
            None
            if rng.random() < 0.08
            else START + timedelta(minutes=20 * rng.randrange(-6, 200))
        )

    rows = [
        (
            i,
            random_time(),
            code,
            rng.choice([True, False, None]),
            rng.choice(slots),
            *(random_count() for _ in range(7)),
        )
        for i, code in enumerate(codes * 6)
    ]
    return rows + [
        (1000 + i, START + 30 * HOUR, "J1", False, "Night", *[40] * 7)
        for i in range(60)
    ]


def route(duration: object) -> str:
    return json.dumps(
        {"features": [{"properties": {"segments": [{"duration": duration}]}}]}
    )


def route_responses() -> list[tuple]:
    rng = random.Random(3)
    segments = [{"steps": [{"duration": 1}], "duration": 2.25}, {"duration": "later"}]
    payloads = [
        *map(route, (0, 0.05, 0.15, 0.25, 7, 12.449, -3.5, -0.04, 1234567.85, 2.5e-7)),
        *map(route, (None, "12", "slow", True, [4], {"value": 4})),
        *(
            None,
            "",
            " ",
            "null",
            "12",
            "[]",
            "{}",
            "<html>busy</html>",
            '{"error": {"code": 5}}',
            '{"features": []}',
        ),
        *(
            route(5)[:30],
            route(5)[:-1],
            route(5) + "}",
            route(5) + " x",
            route(5) + "," + route(6),
            route(5) + "]",
        ),
        *(
            route(5).replace('"', "'"),
            route(5).upper(),
            f"[{route(5)}]",
            route(5).replace("5", "05"),
        ),
        "\n "
        + json.dumps(
            {"type": "x", "features": [{"properties": {"segments": segments}}, 3]},
            indent=2,
        )
        + "\n",
        json.dumps({"features": [{"properties": {"segments": [{}, {"duration": 9}]}}]}),
    ]
    request_ids = [None, 999_999, *[7] * 20, *range(150)]
    return [
        (n, rng.choice(request_ids), START + rng.randrange(4) * HOUR, text)
        for n, text in enumerate(payloads * 7)
    ]


def score_log() -> list[tuple]:
    rng, ids, rows = random.Random(4), count(), []

    def add_run(
        run,
        n,
        label_fn,
        predict_fn,
        splits=("train", "test", "cv", "cv", "Test", "unknown", None),
    ):
        for _ in range(n):
            observed = label_fn()
            group_keys = (
                rng.choice([1, 1, 2, None]),
                rng.choice(splits),
                rng.choice([1, 2, 3, None]),
            )
            rows.append((next(ids), run, *group_keys, observed, predict_fn(observed)))

    add_run("nightly", 200, rng.random, lambda label: label + rng.gauss(0, 0.03))
    add_run("Nightly", 90, rng.random, lambda label: 1.5 - label)
    add_run("exact", 40, lambda: 0.1, lambda label: label)
    add_run("flat", 40, lambda: 0.1, lambda label: label + rng.gauss(0, 0.01))
    add_run(
        "diverged",
        20,
        rng.random,
        lambda label: rng.choice([None, math.nan, math.inf, -math.inf]),
    )
    add_run(
        "unlabelled",
        10,
        lambda: rng.choice([None, math.nan, -math.inf]),
        lambda label: 0.5,
    )
    add_run("no hold-out", 10, rng.random, lambda label: 0.4, splits=("train",))
    return rows + rng.sample(rows, 20)


def saved_models() -> list[tuple]:
    serving_features = [
        ("junction", 0.0, 8.0),
        ("hour", 0.0, 23.0),
        ("is_weekend", 0.0, 1.0),
        ("time_slot", 1.0, 7.0),
    ]
    return [
        (
            "serving",
            0.7,
            0.05,
            1.0,
            serving_features + [(name, 1.5, 100.0) for name in COUNT_COLUMNS],
        ),
        (
            "compact",
            0.6,
            -0.1,
            1.1,
            [
                ("hour_sin", -1.0, 1.0),
                ("hour_cos", -1.0, 1.0),
                ("lag_vehicles_6h", 0.0, 64.0),
            ],
        ),
        ("shallow", 0.25, 0.0, 1.0, [("vehicles", 0.0, 1.0), ("hour", 0.0, 1.0)]),
    ]


def model_nodes() -> list[tuple]:
    """Generate unbalanced trees with non-contiguous IDs. The "shallow" model is a single leaf."""
    rng, ids, rows = random.Random(5), count(), []

    def grow_tree(model, features, tree, node, depth):
        if depth == 0 or (node > 0 and rng.random() < 0.25):
            rows.append(
                (
                    next(ids),
                    model,
                    tree,
                    node,
                    "leaf",
                    0.0,
                    -1,
                    -1,
                    -1,
                    rng.uniform(-0.15, 0.15),
                    0.0,
                )
            )
            return
        children = (2 * node + 2, 2 * node + 1)
        split = (
            rng.choice(features),
            rng.choice([0.3125, 0.625, rng.random()]),
            *children,
            rng.choice(children),
        )
        rows.append((next(ids), model, tree, node, *split, 0.0, rng.uniform(0.1, 9)))
        for child in children:
            grow_tree(model, features, tree, child, depth - 1)

    for (model, *_, features), depths in zip(
        saved_models(), ([6, 3, 0, 4, 5], [2, 6], [0])
    ):
        for tree, depth in enumerate(depths):
            grow_tree(model, [name for name, *_ in features], 3 * tree, 0, depth)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir: Path) -> str:
    write_table(data_dir, "junction_locations", JUNCTION_LOCATIONS)
    for build_rows in (
        readings,
        reading_files,
        requests,
        route_responses,
        score_log,
        saved_models,
        model_nodes,
    ):
        write_table(data_dir, build_rows.__name__, build_rows())
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write empty input tables alongside populated model tables."""
    for name in (
        "readings",
        "reading_files",
        "junction_locations",
        "requests",
        "route_responses",
        "score_log",
    ):
        write_table(data_dir, name, [])
    for build_rows in (saved_models, model_nodes):
        write_table(data_dir, build_rows.__name__, build_rows())
    return str(data_dir)
