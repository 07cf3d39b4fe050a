"""Edge-case rows to add to the sample tables. All data is synthetic, including malformed text."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import make_event, make_message

_FIRST_ID = 10_000_000
_NOON = datetime(2024, 3, 10, 12)
_DAY = timedelta(days=1)
_HOUR = timedelta(hours=1)
_SECOND = timedelta(seconds=1)


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Write each table as a directory of two Parquet files: sample rows and edge-case rows."""
    edge_cases = {
        "lake_events": _assign_ids("event_seq", _build_events()),
        "topic_messages": _build_messages(),
        "lake_lines": _assign_ids("line_id", _build_lake_lines()),
        "export_lines": _assign_ids("line_id", _build_export_lines()),
        "portal_rows": _assign_ids("row_no", _build_portal_rows()),
        "serving_store": _build_serving_rows(),
        "serving_requests": _assign_ids("request_id", _build_requests()),
    }
    for name, rows in edge_cases.items():
        sample = pq.read_table(source / f"{name}.parquet")
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(sample, table_dir / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), table_dir / "awkward.parquet"
        )


def _assign_ids(column: str, rows: list[dict]) -> list[dict]:
    return [{column: row_id, **row} for row_id, row in enumerate(rows, _FIRST_ID)]


def _build_events() -> list[dict]:
    sensor_locations = {
        "date line west": (10.0, 179.996),
        "date line east": (10.0, -179.996),
        "on the date line": (10.004, 180.0),
        "near the pole": (89.996, 0.0),
        "across the pole": (89.996, 180.0),
        "equator": (0.0, 0.004),
        "meridian": (-0.004, 0.0),
        "no fix": (0.0, 0.0),
        **{f"mast {n}": (50.0, 8.0) for n in range(8)},
        **{f"chain {n}": (50.0 + 0.017 * n, 8.0) for n in range(1, 12)},
    }
    rows = [
        make_event(
            name, _NOON, 40.0 + len(name), latitude=latitude, longitude=longitude
        )
        for name, (latitude, longitude) in sensor_locations.items()
    ]
    offsets = [0, 7200, 14401, 86400, 86400, 86401, 86401 + 7 * 3600, 86401 + 15 * 3600]
    rows += [
        make_event("gaps", _NOON + offset * _SECOND, 36.0 + offset % 7)
        for offset in offsets
    ]
    rows += [
        make_event("five times", _NOON + (n % 5) * _HOUR, 7.0, no2=3.0)
        for n in range(15)
    ]
    rows += [
        make_event("six times", _NOON + n * _HOUR, 0.0 if n % 2 else -0.0)
        for n in range(6)
    ]
    rows += [
        make_event("at the limit", _NOON + n * _HOUR, 35.0, humidity=float(n))
        for n in range(60)
    ]
    rows += [
        make_event(
            "copies",
            _NOON,
            30.0 + n // 40 % 3 * 4,
            latitude=1.0 + n // 150 % 2,
            longitude=2.0,
        )
        for n in range(900)
    ]
    rows += [
        make_event("wild", _NOON + n * 20 * _HOUR, 1e12 if n == 1 else 0.1)
        for n in range(5)
    ]
    rows += [
        make_event("not finite", _NOON, value, no2=value)
        for value in (math.nan, -math.inf, None)
    ]
    rows += [
        make_event(name, "2024-03-10 02:30:00", 1.0)
        for name in ("D 1", "D/1", " D 1", "NULL", "")
    ]
    rows += [
        make_event("ALL", time, 9.0)
        for time in ("1969-12-31 23:59:59", "1970-01-01", "2024")
    ]
    rows += [make_event("unset clock", "0001-01-01T00:00:00", 3.0)]
    rows += [
        make_event("lagging", _NOON, 5.0, ingestion_time=ingestion_time)
        for ingestion_time in (
            "2024-03-10T13:00:00.9Z",
            "2024-03-10T07:00:01-06:00",
            "2024",
            "soon",
        )
    ]
    return rows


def _build_messages() -> list[dict]:
    def make_reading(
        event_time: datetime | str, pm25: object, sensor_id: str | None = "edge"
    ) -> dict:
        return {
            "event_time": str(event_time),
            "sensor_id": sensor_id,
            "pm25": pm25,
            "no2": 1.5,
        }

    deliveries = [
        (3 * _HOUR, make_reading(_NOON, 36)),
        (3 * _HOUR + _SECOND / 1000, make_reading(_NOON, 35)),
        (2 * _HOUR, make_reading(_NOON + 2 * _HOUR, 50.5)),
        (4 * _HOUR, make_reading(_NOON + 4 * _HOUR + _SECOND, "40")),
        (4 * _HOUR, make_reading(_NOON + 5 * _HOUR, 1)),
        (4 * _HOUR, make_reading(_NOON + 5 * _HOUR + _SECOND, 2)),
        (5 * _HOUR, make_reading("3/10/2024 1:2:3 PM", math.nan, "null")),
        (5 * _HOUR, make_reading("2999-01-01", 99, "")),
        (5 * _HOUR, make_reading("0002-01-01 01:00:00", 99, None)),
    ]
    deliveries += [
        (n * _DAY, make_reading(_NOON + n * _DAY, 30 + n % 3 * 4)) for n in range(1, 9)
    ]
    malformed = [
        b'{"pm25": 50} junk',
        b'[{"pm25": 50}]',
        b'{"sensor_id": "\xe2\x82"}',
        b"",
        None,
    ]
    deliveries += [(2000 * _HOUR, payload) for payload in malformed + malformed]
    rows = [
        make_message(60 + 2 * n, _NOON + lag, payload)
        for n, (lag, payload) in enumerate(deliveries)
    ]
    return rows + rows[:3] + [make_message(63, _NOON, {}, msg_key=b"\xff")] * 70


def _build_lake_lines() -> list[dict]:
    def make_csv_line(num_fields: int, sensor: str = "csv") -> str:
        return ",".join([sensor, "01/05/2024 junk", *["36"] * (num_fields - 2)])

    json_records = [
        {
            "sensor_id": 'tab\t"quote"',
            "event_time": "",
            "timestamp": "2024-01-05",
            "no2": 999,
        },
        {
            "sensor_id": "007",
            "event_time": " ",
            "timestamp": "2024-01-05",
            "no2": " 998 ",
        },
        {"sensor_id": "", "node_id": "hidden", "pm25": "", "pm2.5": 50},
        {"nested": {"sensor_id": "inner", "pm25": 50}, "device_id": 12, "pm2_5": True},
    ]
    files = {
        "odd/part-mixed": [
            *map(json.dumps, json_records),
            make_csv_line(24),
            make_csv_line(25),
            '{"pm25": 1} {}',
        ],
        "odd/part-blank": ["", " \t"],
        "odd/partial/notes": [
            make_csv_line(25, '"a,b"'),
            make_csv_line(25, "Sensor ID"),
        ],
        "odd/table.txt": [
            "",
            "time,sensor_id,pm25,no2,lat,lon",
            "2024-01-05,A",
            ",,,",
            "{}",
        ],
        "_odd/part-0": [make_csv_line(25)],
    }
    return [
        {"file_path": path, "line_text": line} for path in files for line in files[path]
    ]


def _build_export_lines() -> list[dict]:
    files = [
        ["", "a,b"],
        [",,", '""," "', *["1"] * 7],
        ["x,x,x_2,X,,%", "1,2,3"],
        [
            '\ufeff"time, local",Time,time,site_id,my pm25,my pm25,no2,lat,lon',
            '1,2,1/5/2024 1:02:03 pm," A ""1"" ",10,20,None,1,2,surplus',
            " ",
            "",
        ],
    ]
    return [
        {"file_id": file_id, "line_text": line}
        for file_id, lines in enumerate(files, _FIRST_ID)
        for line in lines
    ]


def _build_portal_rows() -> list[dict]:
    records = [
        ("null", "2023-12-31T23:02:03.1234567-06:00", "1e2"),
        (" ", "2024", ".5"),
        ("", "01/05/2024", "5."),
        ("big", "2024-01-05", "1e999"),
        (None, None, None),
    ]
    return [
        {
            "datasourceid": sensor,
            "measurement_time": time,
            "pm2_5concmassindividual_value": pm25,
        }
        for sensor, time, pm25 in records
    ]


def _build_serving_rows() -> list[dict]:
    keys = ["edge_20240310T120000", "edge_20240310T130000", "edge_20200101T000000"]
    keys += ["edge_1_20240310T120000", "edge_20240230T120000", "edge", ""]
    column_families = [None, {"pm25": " 36 "}]
    return [{"row_key": key, "m": column_families[n % 2]} for n, key in enumerate(keys)]


def _build_requests() -> list[dict]:
    ranges = [
        (_NOON, _NOON + _HOUR),
        (_NOON + _SECOND / 2, _NOON + _HOUR + _SECOND / 2),
        (_NOON - _SECOND / 2, None),
        (_NOON + _HOUR, _NOON),
        (datetime(1900, 1, 1), datetime(2999, 1, 1)),
        (None, _NOON),
    ]
    return [
        {"sensor_id": sensor_id, "from_ts": start, "to_ts": end}
        for sensor_id in ("\tedge ", "edge/1", "EDGE", "null", None)
        for start, end in ranges
    ]
