"""A small synthetic fleet dataset made up mostly of edge cases.

Tracks cross tick zero and time block boundaries, and stay near the origin on a quarter-centimetre
grid, so that dense clusters, exact ties and negative cell indices are common.
"""

import math
import random

from wakeline.functions.ticks import BLOCK_TICKS, MAX_TICK, MIN_TICK
from wakeline.sources import tables

DOUBLE_UNSAFE_ID = 2**62 + 1
ORPHAN_IDS = (404, 405)
ROBOTS = [
    (7, "Vexmoor"),
    (3, "Quillop"),
    (-5, "vexmoor"),
    (0, "Vexmoor "),
    (DOUBLE_UNSAFE_ID, ""),
    (DOUBLE_UNSAFE_ID + 1, "NULL"),
    (21, 'Comma, "quoted"'),
    (22, "Zo\N{LATIN SMALL LETTER E WITH ACUTE}"),
    (23, "Zoe\N{COMBINING ACUTE ACCENT}"),
    (30, "Parked \N{ROBOT FACE}"),
    (31, "Seen once"),
    (32, "Never seen"),
]
TICK_RANGES = [
    range(-70, 70),
    range(BLOCK_TICKS - 80, BLOCK_TICKS + 80),
    range(4 * BLOCK_TICKS - 1, 4 * BLOCK_TICKS + 1),
    range(10**7, 10**7 + 20),
]
INTERVALS = [
    (1, MIN_TICK, MAX_TICK, None),
    (2, -30, 30, "creep"),
    (3, -30, 30, "creep"),
    (4, 0, 50, "creep"),
    (5, 50, BLOCK_TICKS, "creep"),
    (6, 30, -30, "reversed"),
    (7, 5, 5, "point"),
    (9, BLOCK_TICKS - 1, BLOCK_TICKS, ""),
    (10, BLOCK_TICKS + 1, 9_999_999_999, "Creep "),
    (11, 1000, 2000, "nobody"),
    (13, MIN_TICK, -1, None),
    (14, BLOCK_TICKS - 256, BLOCK_TICKS - 1, "one bin"),
]


def make_edge_case_tables(seed: int = 0) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    samples = _make_samples(rng)
    rows_by_table = {
        tables.ROBOTS: list(ROBOTS),
        tables.TRAJECTORIES: [(3 * n + 1, *sample) for n, sample in enumerate(samples)],
        tables.TARGET_INTERVALS: list(INTERVALS),
        tables.POSITION_REPORTS: _make_reports(rng, samples),
        tables.WATCH_PAIRS: _make_watch_pairs(rng),
        tables.ROBOT_LINES: _with_offsets(rng, _make_robot_file(rng)),
        tables.INTERVAL_LINES: _with_offsets(rng, INTERVAL_FILE),
        tables.TRACK_LINES: [
            (name, *line)
            for name in TRACK_FILES
            for line in _with_offsets(rng, _make_track_file(rng))
        ],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _make_samples(rng: random.Random) -> list[tuple]:
    samples = [
        (31, BLOCK_TICKS, -0.0, 0.0),
        *[(30, t, 0.5, -0.5) for ticks in TICK_RANGES for t in ticks],
    ]
    for robot in (*[robot_id for robot_id, _ in ROBOTS[:9]], *ORPHAN_IDS):
        x, y, move_probability, gap_end = 0.0, 0.0, 0.5, MIN_TICK
        for tick in (tick for ticks in TICK_RANGES for tick in ticks):
            if rng.random() < 0.05:
                move_probability = rng.choice([0.0, 0.2, 1.0])
            if rng.random() < move_probability:
                x, y = (max(-2.5, min(2.5, v + rng.randint(-2, 2) / 4)) for v in (x, y))
            if rng.random() < 0.02:
                gap_end = tick + rng.choice([1, 1, 2, 9, 10, 11, 31])
            if tick >= gap_end:
                outlier_offset = (
                    rng.choice([40.0, -3000.0]) if rng.random() < 0.01 else 0.0
                )
                samples.append((robot, tick, x + outlier_offset, y))
    rng.shuffle(samples)
    return samples


def _make_reports(rng: random.Random, samples: list[tuple]) -> list[tuple]:
    payloads = [sample for sample in samples if rng.random() < 0.7]
    payloads += [
        (r, t + rng.choice([0, 0, 1, 200]), x + 0.75, y) for r, t, x, y in samples[:700]
    ]
    for robot, tick, x, y in samples[:120]:
        invalid_row = [robot, tick, x, y]
        field_index = rng.randrange(4)
        invalid_row[field_index] = (
            rng.choice([None, math.nan, math.inf, -math.inf])
            if field_index > 1
            else None
        )
        payloads.append(tuple(invalid_row))
    ids = rng.sample(range(-(10**6), 10**12), len(payloads))
    delays = [-1, 0, 60, 61, 9000]
    reports = [
        (i, *row, (row[1] or 0) + rng.choice(delays)) for i, row in zip(ids, payloads)
    ]
    return reports + rng.choices(reports, k=300)


def _make_watch_pairs(rng: random.Random) -> list[tuple]:
    names = [name for _, name in ROBOTS] + [None, "VEXMOOR"]
    thresholds = [None, math.nan, 1.0, 0.25, 2.5, 0.0, -1.0, math.inf]
    pairs = [(rng.choice(names), rng.choice(names), t) for t in thresholds * 5]
    pairs += [
        (*name_pair, t) for name_pair in (names[:2], names[1::-1]) for t in thresholds
    ]
    return [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]


# Deliberately corrupted files.
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
INTERVAL_FILE = [
    f"{BOM}1,2,lost as the header",
    "5,40,late\r",
    "",
    "x,3,bad",
    "1,6,",
    "1,6",
    '"9"," 2\t","say ""hi"", twice"',
    "1e1,20,exponent",
    "-3,+9223372036854775807, padded ",
    "1,9223372036854775808,too big",
    "5,40,late",
]
TRACK_FILES = [
    *["t7.csv", "t3.csv", "t10.csv", "t99.csv", "t9223372036854775807.csv"],
    *[
        "t07.csv",
        "t0.csv",
        "t-5.csv",
        "T3.CSV",
        "t3.csv.bak",
        "t9223372036854775808.csv",
    ],
]
EDGE_CASE_TRACK_LINES = [
    *["", "\r", " ", ",", "7", "1,2,3", "1,2,", "8,", '"1,2"', "x,y"],
    *["9" * 5000, '"' + "a," * 5000],
    *[
        "nan,1",
        "1,inf",
        "1e999,1",
        "1d,1",
        "0x1p3,1",
        "1_0,1",
        ".,1",
        "1e,1",
        f"{BOM}1,1",
    ],
    *[
        "\N{ARABIC-INDIC DIGIT ONE},1",
        "1,1\N{LINE SEPARATOR}",
        "1,\f1",
        '"' + '""' * 3000 + '",1',
    ],
    *['"0.5","-.5"', " 1. ,\t+1E-1 \r", "-0,1e-999"],
]


def _make_robot_file(rng: random.Random) -> list[str]:
    fixed_lines = [
        f"{BOM}7,Vexmoor\r",
        "7,Quillop",
        '" 3 ",Quillop',
        '+010,"C, ""Jr"""',
        "4, A",
        "6,",
    ]
    malformed_lines = ["", "\r", " ", "4.0,D", "5,D,", "99999999999999999999,E", ",F"]
    conflicting_lines = [
        f"{rng.randint(100, 130)},R{rng.randint(0, 30)}" for _ in range(80)
    ]
    return [*fixed_lines, *malformed_lines, "-5,Negative", "0,Zero", *conflicting_lines]


def _make_track_file(rng: random.Random) -> list[str]:
    lines = [f"{rng.randint(0, 5) / 4},{rng.randint(-2, 2) / 4}" for _ in range(120)]
    lines += EDGE_CASE_TRACK_LINES
    rng.shuffle(lines)
    return [BOM + lines[0], *lines[1:]]


def _with_offsets(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Pair the lines with increasing random offsets that span several chunks."""
    return list(zip(sorted(rng.sample(range(10**7), len(lines))), lines))
