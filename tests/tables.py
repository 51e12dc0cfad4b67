"""Helpers for building small test tables. All data, including malformed lines, is synthetic."""

import math
import random
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.operators.pieces import MIN_PIECE_ROWS_SETTING
from frostline.sources import tables
from frostline.sources.tables import Table
from frostline.streaming.job import Job
from frostline.streaming.replay import BATCHES_SETTING

SPLIT_SETTINGS = {MIN_PIECE_ROWS_SETTING: 16, BATCHES_SETTING: 3}

START_TIME = datetime(2025, 3, 11, 21)

EDGE_CASE_IDS = [
    "",
    "SENSOR_17",
    '"7"\\a',
    "温度",
    "🌡" * 20,
    "x" * 21,
    "\ufeffs",
    " pad",
    "a,b",
]
EDGE_CASE_TEMPERATURES = [
    0.0,
    -0.0,
    30.0,
    32.0,
    -999.0,
    1.25e7,
    5e-4,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_TIMESTAMPS = [-1, 0, 3, 2**32, 1_741_700_000_000]
EDGE_CASE_NUMBERS = [
    "7.",
    ".5",
    "1e2",
    "36.5F",
    "+7d",
    "0x1p3",
    "-0x1.8P1f",
    "2e23",
    "nan",
    "inf",
    "7C",
]
WORDS = [
    "a",
    "a",
    "a",
    "b",
    "",
    "",
    "A",
    "é",
    "e\u0301",
    "x\ty",
    "c,",
    "🌡",
    "\uffee",
    "\r\n",
]
EDGE_CASE_LINES = [
    "",
    "   ",
    ",,",
    "sensor_id, ts, temperature",
    "sensor_2; 5; 1.0",
    "sensor_2, 5",
    "sensor_2, 5.0, 1",
    "sensor_2, 9223372036854775808, 1",
    "sensor_2, \uff15, 1",
    "sensor_2, 5,\u00a01",
    "\tsensor_2\x01,\t+005 , 36,5,extra\r",
    "top, 9223372036854775807, 1",
]


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def write_table(
    directory: Path, table: Table, rows: Iterable[tuple], name: str | None = None
) -> str:
    """Write rows to a single Parquet file in ``directory`` and return the directory path."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    directory.mkdir(parents=True, exist_ok=True)
    # Streams ignore hidden files, so write to one and rename it to avoid partial reads.
    pq.write_table(pa.Table.from_pylist(records, schema), directory / ".draft")
    (directory / ".draft").replace(directory / f"{name or table.name}.parquet")
    return str(directory)


class LandingZone:
    """A source directory that receives files incrementally, plus the consuming job's output."""

    def __init__(self, spark: SparkSession, base_dir: Path, table: Table):
        self.source = base_dir / "source"
        self.job = Job(spark, str(base_dir / "output"))
        self._table = table
        self._landed = 0

    def land_rows(self, *rows: tuple) -> None:
        write_table(self.source, self._table, rows, name=str(self._landed))
        self._landed += len(rows)

    def land(self, *rows: tuple) -> None:
        """Write ``(seconds, *fields)`` rows to the source with sequential IDs starting at 1."""
        numbered = enumerate(rows, start=self._landed + 1)
        self.land_rows(
            *(
                (row_id, timestamp_at(seconds), *fields)
                for row_id, (seconds, *fields) in numbered
            )
        )

    def land_lines(self, *lines: str, seconds: float = 0) -> None:
        self.land(*((seconds, "collector.txt", line) for line in lines))

    def run(self, start: Callable, **options: object) -> Job:
        """Start a new run of the job and wait until it has processed all available input."""
        start(
            self.job.spark, str(self.source), self.job.output, **options
        ).awaitTermination()
        return self.job


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate all tables with a skewed sensor key, ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    lines = [
        (row_id, received_at, f"file_{row_id % 97}", _line(rng, *reading))
        for row_id, received_at, *reading in _readings(rng, 1200)
    ]
    records = [
        (
            rng.choice([0, 0, 0, 1, 2]),
            row_id,
            received_at,
            None if row_id % 50 == 0 else line,
        )
        for row_id, received_at, _, line in lines
    ]
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(7))) for _ in range(400)]
    literals = [
        *[
            "1",
            "2.0",
            '"String"',
            '"17"',
            " 42 ",
            "-0",
            "4e2",
            "92233720368547758080",
            None,
            "",
        ],
        *[
            "007",
            "NaN",
            '"open',
            "null",
            "true",
            "[3]",
            "1 2",
            '"a\\\\b\\t\\u51b7"',
            '""',
            "1.",
        ],
    ]
    stored_temperatures = ["31", "31.000", "3.1E1", "32", "NaN", "n/a", " 31", "31\n"]
    return {
        tables.READINGS: _readings(rng, 2400),
        tables.READING_LINES: lines,
        tables.TOPIC_RECORDS: records + rng.choices(records, k=60) + [records[0]] * 300,
        tables.TEXT_LINES: [
            (n, timestamp_at(n * 7 % 9 * 900), text) for n, text in enumerate(texts)
        ],
        tables.DOCUMENTS: [
            (n, text or None, rng.choice(["en", "EN", None]))
            for n, text in enumerate(texts)
        ],
        tables.MIXED_ELEMENTS: list(enumerate(literals)),
        tables.TEMPERATURES: [
            *((f"sensor_{n}", 31.0) for n in range(9)),
            *[("sensor_1", 31.0), ("sensor_2", 90.0)],
            *[("sensor_17", -50.0), ("sensor_17", math.nan)],
        ],
        tables.SENSOR_TEMPERATURE: [
            (f"sensor_{n}", text) for n, text in enumerate(stored_temperatures)
        ]
        + [("retired", "1.0")],
        tables.SENSOR_DOCUMENTS: [
            (
                n,
                rng.choice(["s", " s", "", None]),
                rng.choice([*stored_temperatures, "0.0", "-0.0", "nan", "", None]),
                rng.choice(["5", " +05 ", "5.0", "-1", None]),
            )
            for n in range(300)
        ],
    }


def _readings(rng: random.Random, min_rows: int) -> list[tuple]:
    rows, baselines, seconds = [], {}, 0.0
    while len(rows) < min_rows:
        seconds += rng.choices([0, 0.5, 1, 5, 10, 60, 300], [30, 10, 30, 10, 10, 8, 2])[
            0
        ]
        sensor = rng.choice(
            ["sensor_17"] * 20 + ["sensor_1", "sensor_2"] * 4 + EDGE_CASE_IDS + [None]
        )
        baseline = baselines.get(sensor, 31.0) + rng.choice(
            [0, 0.5, 0.5, 1, -2, 10, -10.5, 11]
        )
        baselines[sensor] = baseline if -5 < baseline < 45 else 20.0
        ts = int(timestamp_at(seconds).replace(tzinfo=UTC).timestamp())
        ts -= rng.choices([0, 1, 2, 12, 70, -45], [80, 6, 6, 4, 3, 1])[0]
        if rng.random() < 0.03:
            ts = rng.choice([*EDGE_CASE_TIMESTAMPS, None])
        is_edge_case = rng.random() < 0.12
        temperature = (
            rng.choice([*EDGE_CASE_TEMPERATURES, None])
            if is_edge_case
            else baselines[sensor]
        )
        for _ in range(rng.choices([1, 2, 19, 20, 70], [960, 30, 3, 5, 2])[0]):
            rows.append((timestamp_at(seconds), sensor, ts, temperature))
        if rng.random() < 0.02:
            rows.append((timestamp_at(seconds), *rng.choice(rows)[1:]))
    ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    return sorted((row_id, *row) for row_id, row in zip(ids, rows, strict=True))


def _line(rng: random.Random, sensor: str, ts: int, temperature: float) -> str:
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_LINES)
    text = str(temperature).replace("nan", "NaN").replace("inf", "Infinity")
    return f"{sensor}, {ts}, {rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.04 else text}"
