"""Edge-case test data for a small road network.

All rows are synthetic, including the deliberately malformed timestamps, lines and files and the
credentials in the camera master file. Values are few and small, so ties and zero sums are common.
"""

import random
from datetime import timedelta

from roadrhythm.schemas import COUNTERS, CSV_HEADERS, PASSAGE_HEADERS
from tests.builders import (
    at,
    make_camera_log_row,
    make_passage,
    make_passage_workbook,
    make_workbook,
)

# Two Saturdays, two Sundays (DST skips 02:00 in New York on the second), a leap day and weekdays.
DAYS = [
    at(f"2024-{day}")
    for day in "02-26 02-29 03-02 03-03 03-04 03-07 03-09 03-10".split()
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "20240230100000",
    "20240304240000",
    "20240304095960",
    "2024030410000",
    " 2024030410000",
    "+2024030410000",
    "20240304100000 ",
    "2.02403E+13",
    "00000304100000",
    "２０２４0304100000",
]
FAKE_PASSWORD = "not-a-real-password"


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    passages = _generate_passages(rng)
    return {
        "camera_log": _generate_camera_log(rng),
        "camera_master": [
            *[("a", 1, "2024/01/01 00:00:00")] * 2,
            ("B", 1, "2024/01/01 00:00:00"),
            ("B", 2, None),
            ("é", 1, None),
            ('silent, "x"', 1, None),
            ("c", 2, "2024/01/01 00:00:00"),
            ("c", None, "2024/02/01 00:00:00"),
            ("steady", 3, None),
            ("zeros", 4, None),
            ("absent", 5, None),
            ("new", 6, None),
            ("undone", -7, None),
        ],
        "approach_volume": _generate_readings(rng),
        "area_map": [
            *[(1, 10)] * 2,
            *[
                (2, 10),
                (2, 11),
                (10, 11),
                (10, 12),
                (3, 13),
                (4, 14),
                (5, 15),
                (99, 16),
            ],
            *[(3, 17), (1, 17), (None, 18), (6, None), (None, None)],
        ],
        "probe_passage": passages,
        "corridor_spot": [
            (1, "A"),
            (1, "A"),
            (1, "B"),
            (2, "B"),
            (2, "C"),
            (3, "D"),
            (4, "Z"),
        ],
        "corridor_section": [
            *[(1, 0, "A", "B"), (1, 1, "B", "C"), (1, 2, "A", "B"), (1, 3, "C", "D")],
            *[(1, 4, "A", "Z"), (2, 0, "C", "B"), (2, 1, "A", "B"), (2, 2, "B", "B")],
            *[(4, 0, "Z", "Y"), (5, 0, "A", "B")],
        ],
        "probe_workbook": _generate_workbooks(passages),
        "csv_delivery": _generate_deliveries(rng),
    }


def _random_delay(rng: random.Random) -> timedelta:
    return timedelta(hours=rng.choice([0, 1, 1, 1, 2, 3, 24]))


def _generate_camera_log(rng: random.Random) -> list[dict]:
    rows = []
    for day in DAYS:
        for camera, row_count in (
            ("a", 60),
            ("B", 30),
            ("é", 2),
            ("c", 25),
            ("a ", 2),
            (None, 2),
        ):
            for _ in range(row_count):
                ts = day + timedelta(
                    seconds=600 * rng.randrange(144) + rng.choice([0, 299])
                )
                counters = {
                    name: rng.choice([0, 0, 0, 0, 1, 3, -1, None]) for name in COUNTERS
                }
                rows.append(
                    make_camera_log_row(
                        camera, ts, loaded_at=ts + _random_delay(rng), **counters
                    )
                )
        rows += [
            make_camera_log_row("steady", day + timedelta(hours=hour), 6, 2)
            for hour in (2, 8, 9)
        ]
        rows.append(make_camera_log_row("zeros", day))
    last_loaded_at = at("2024-03-12 05:00")
    rows += [
        make_camera_log_row("a", None, 5),
        make_camera_log_row("c", DAYS[0], **dict.fromkeys(COUNTERS)),
        make_camera_log_row(
            "a", at("2024-03-10 02:29:59.999999"), 40, loaded_at=last_loaded_at
        ),
        make_camera_log_row("new", DAYS[-1], 3, loaded_at=last_loaded_at),
        make_camera_log_row("undone", DAYS[0], 1),
        make_camera_log_row("undone", DAYS[0], -1, loaded_at=last_loaded_at),
    ]
    return rows + rng.sample(rows, 40) + [rows[7]] * 500


def _generate_readings(rng: random.Random) -> list[tuple]:
    approaches = [
        (1, "N"),
        (1, "n"),
        (1, "N "),
        (2, "N-E"),
        (2, ""),
        (10, "S"),
        (6, "W"),
    ]
    rows = []
    for day in DAYS:
        for approach in [*approaches, (None, "N"), (1, None)]:
            for _ in range(20):
                ts = day + timedelta(minutes=15 * rng.randrange(8, 90))
                volume = rng.choice([None, -1, 0, 1, 2, 7, 30])
                rows.append((*approach, ts, volume, ts + _random_delay(rng)))
        for hour in range(24):
            rows.append(
                (3, "steady", day + timedelta(hours=hour), 5, day + timedelta(days=1))
            )
        rows.append((4, "dead", day, 0, day))
    first, last = DAYS[0], DAYS[-1]
    rows += [
        (5, "once", first, 9, first),
        (1, "N", None, 4, first),
        (8, "new", last, 3, last),
    ]
    return rows + rng.sample(rows, 60)


def _generate_passages(rng: random.Random) -> list[dict]:
    rows = []
    for day in DAYS:
        for _ in range(60):
            vehicle = rng.choice(
                [None, "", "shared", "shared", f"v{rng.randrange(40)}"] * 2
            )
            vehicle = rng.choice([vehicle, f"v{rng.randrange(40)}"])
            from_spot = rng.choice("AABCD")
            arrived_at = day + timedelta(
                minutes=rng.choice([110, 560, 569, 580, 600, 620, 1430])
            )
            for _ in range(rng.randint(1, 4)):
                to_spot = rng.choice("ABBBCDa")
                arrived_at += timedelta(
                    seconds=rng.choice([0, 1, 60, 60, 600, 1800, 1801])
                )
                seconds = rng.choice([None, -5, 0, 1, 9000, *range(55, 70)])
                row = make_passage(
                    len(rows), vehicle, f"{from_spot}-{to_spot}", arrived_at, seconds
                )
                row["src_file"] = rng.choice(["a.xlsx", "B.xlsx", "é.xlsx"])
                rows.append(row | _random_passage_fault(rng))
                from_spot = to_spot
    duplicates = (
        rng.sample(rows, 80)
        + [make_passage(0, "shared", "A-B", at("2024-03-04 10:00"))] * 600
    )
    return rows + [
        row | {"src_file": "Again.xlsx", "src_row": i}
        for i, row in enumerate(duplicates)
    ]


def _random_passage_fault(rng: random.Random) -> dict:
    faults = [
        {"arrived_raw": rng.choice(INVALID_TIMESTAMPS)},
        {"departed_raw": rng.choice(INVALID_TIMESTAMPS)},
        {"status_code": rng.choice([0, None])},
        {rng.choice(["from_spot", "to_spot"]): rng.choice([None, ""])},
        {"travel_seconds": 61},
    ]
    return rng.choice(faults) if rng.random() < 0.2 else {}


def _generate_workbooks(passages: list[dict]) -> list[tuple]:
    first = make_passage_workbook(passages[:400])
    second = make_passage_workbook(passages[300:900], True)
    return [
        ("one.xlsx", first),
        ("one copy+1.xlsx", first),
        ("Two.xlsx", second),
        ("cut.xlsx", second[:-40]),
        ("no_sheet.xlsx", make_workbook({"rse": [list(PASSAGE_HEADERS)]})),
        (
            "no_column.xlsx",
            make_workbook({"RSE": [list(PASSAGE_HEADERS)[1:], [1] * 7]}),
        ),
        ("no_rows.xlsx", make_passage_workbook([])),
    ]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2024-02-26 00:00:00",
        "2024-03-10 02:30:00",
        "2024/03/11 08:05:00",
    ] * 5
    invalid_timestamps = [
        "2024-02-30 00:00:00",
        "2024-03-11 24:00:00",
        "2024/03-11 08:05:00",
        "2024-03-11",
    ]
    numbers = ["0", "1", "2", "07", "-1", "", "N/A", "inf"] * 25
    values_by_column = {
        "REG_DT": timestamps + invalid_timestamps,
        "CCTV_ID": ["a", "c", "B", "zeros", " a", 'q"x, y', "spare", ""],
        "CRSRD_ID": ["1", "2", "2", "3", "77", "-4", "", "9" * 16, "9" * 19],
        "SA": ["10", "11", "20", "21", "inf"],
        "DIR": ["N", "n ", ""],
        "CCTV_LOGIN_PW": [FAKE_PASSWORD],
        "NOTE": ["", 'checked, "twice"', "교차로" * 2000],
    }
    invalid_numbers = ["3.5", "1,204", "-", " 1", "1" * 16]

    def format_csv_line(fields: list[str], quote_all: bool) -> str:
        quoted = (
            '"' + f.replace('"', '""') + '"' if quote_all or "," in f else f
            for f in fields
        )
        return ",".join(quoted)

    files = []
    for feed, headers in CSV_HEADERS.items():
        for index, stem in enumerate(["a", "B", "c d", "e+f", "é"]):
            columns = [*list(headers)[index == 3 :], "CCTV_LOGIN_PW", "NOTE"]
            rng.shuffle(columns)
            records = [
                [
                    rng.choice(values_by_column.get(column, numbers + invalid_numbers))
                    for column in columns
                ]
                for _ in range(30 if "REG_DT" in headers else 6)
            ]
            records += [
                records[0],
                columns,
                records[1][:-1],
                [*records[2], "extra"],
                [],
                records[3],
            ]
            line_ending = "\r\n" if index % 2 else "\n"
            text = line_ending.join(
                format_csv_line(fields, index == 2) for fields in [columns, *records]
            )
            content = "\ufeff" * (index > 1) + text + line_ending * index
            files.append((f"{feed}_{stem}.csv", feed, content))
        files.append((f"{feed}_blank.csv", feed, ""))
        files.append((f"{feed}_header.csv", feed, ",".join(headers)))
    return files
