"""Tests for JSON decoding. All payloads, including the malformed ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from airshed.analytics.quality import profile_json_keys
from airshed.operators.json_objects import with_json_fields, with_json_text
from airshed.operators.lake_lines import extract_events
from airshed.operators.messages import decode_events, decode_leniently, encode_events
from airshed.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from airshed.sources.tables import TABLE_SCHEMAS
from airshed.sources.topics import FolderTopic
from tests.building import make_event, make_df, lake, make_message
from tests.comparing import assert_same_rows, collect_rows

UNKNOWN = "unknown_sensor"
NULL_PAIR = (None, None)

# Maps each payload to its expected (sensor_id, pm25) for the stream, live views and reports.
PAYLOADS = {
    '{"sensor_id":"A","pm25":40}': (("A", 40), ("A", 40), ("A", 40)),
    '{"pm25":"40","sensor_id":" A"}': ((" A", None), (" A", 40), ("A", 40)),
    '{"pm25":{"pm25":1},"sensor_id":"A"}': (("A", None), ("A", None), ("A", None)),
    '{"pm25":true,"sensor_id":1.50}': (("1.50", None), ("1.50", None), ("1.50", None)),
    '{"sensor_id":NaN,"pm25":-Infinity}': (("NaN", None), ("NaN", None), ("NaN", None)),
    '{"sensor_id":"A","pm25":1,"pm25":2}': (("A", 2), ("A", 2), ("A", 2)),
    '{"sensor_id":"A","pm25":1,"pm25":"2"}': (("A", None), ("A", 2), ("A", 2)),
    '{"sensor_id":"A","pm25":1,"pm25":null}': (("A", None), ("A", None), ("A", None)),
    '{"sensor_id":"","node_id":"N","pm25":1}': ((UNKNOWN, 1), ("", 1), (None, 1)),
    '{"sensor_id":null,"node_id":"N","pm2.5":4}': (
        (UNKNOWN, None),
        NULL_PAIR,
        ("N", 4),
    ),
    '{"Sensor_ID":"A","PM25":1}': ((UNKNOWN, None), NULL_PAIR, NULL_PAIR),
    '{"sensor_id":"A","pm25":"x",': ((UNKNOWN, None), NULL_PAIR, NULL_PAIR),
    '{"sensor_id":"A"}{"pm25":1}': ((UNKNOWN, None), NULL_PAIR, NULL_PAIR),
    '{"sensor_id":"A"},{"pm25":1}]': ((UNKNOWN, None), NULL_PAIR, NULL_PAIR),
    '{"sensor_id":"A","pm25":99},{"_end_of_text":""}] junk': (
        (UNKNOWN, None),
        NULL_PAIR,
        NULL_PAIR,
    ),
    f'{{"sensor_id":"A","no2":{"9" * 1100},"pm25":1e1}}': (
        ("A", 10),
        ("A", 10),
        ("A", 10),
    ),
    "{'sensor_id':'A'}": ((UNKNOWN, None), NULL_PAIR, NULL_PAIR),
}


def make_lake_lines_df(spark, lines):
    return make_df(
        spark,
        TABLE_SCHEMAS["lake_lines"],
        [(n, "f", line) for n, line in enumerate(lines)],
    )


@pytest.mark.parametrize(("at", "decode"), [(0, decode_events), (1, decode_leniently)])
def test_message_decoders(spark, at, decode):
    messages = [
        make_message(n, datetime(2024, 1, 1), text.encode())
        for n, text in enumerate(PAYLOADS)
    ]
    decoded_df = decode(make_df(spark, MESSAGE_SCHEMA, messages)).orderBy("offset_no")
    actual = dict(
        zip(PAYLOADS, collect_rows(decoded_df.select("sensor_id", "pm25")), strict=True)
    )
    assert actual == {text: readings[at] for text, readings in PAYLOADS.items()}


def test_lake_line_decoder(spark):
    events_df = extract_events(make_lake_lines_df(spark, PAYLOADS)).orderBy("line_id")
    actual = dict(
        zip(PAYLOADS, collect_rows(events_df.select("sensor_id", "pm25")), strict=True)
    )
    assert actual == {text: readings[2] for text, readings in PAYLOADS.items()}


@pytest.mark.parametrize("read", [with_json_fields, with_json_text])
def test_fuzzed_json_parsing_matches_python_json(spark, read):
    rng = random.Random(1)
    base_json = r'{"a": -1.50e+2, "x": ["q\":1,", {"a": 0}], "b": "t\\ 2, é", "c": NaN}'

    def mutate_json() -> str:
        position = rng.randrange(len(base_json) + 1)
        replacement = rng.choice(["", *'{}[]",:\\0.e- '])
        return (
            base_json[:position]
            + replacement
            + base_json[position + rng.randrange(3) :]
        )

    def parse_with_stdlib(text: str) -> dict | None:
        try:
            parsed = json.loads(
                text, parse_float=str, parse_int=str, parse_constant=str
            )
        except ValueError:
            return None
        return {key: parsed.get(key) for key in "abc"}

    texts = {mutate_json() for _ in range(4000)}
    parsed_df = read(
        make_df(spark, "text string", [(t,) for t in texts]), col("text"), list("abc")
    )
    actual = {
        text: fields and {key: fields[key] for key in "abc"}
        for text, fields in collect_rows(parsed_df)
    }
    assert actual == {text: parse_with_stdlib(text) for text in texts}


def test_parses_very_long_line_without_truncation(spark):
    text = json.dumps(
        {"note": 'a "b" 1, ' * 50_000, "list": [*range(50_000)], "a": 1.25}
    )
    parsed_df = with_json_text(
        make_df(spark, "text string", [(text,)]), col("text"), ["a"]
    )
    assert collect_rows(parsed_df.select("fields.a")) == [("1.25",)]


def test_key_profile_uses_last_value_of_duplicate_key(spark):
    texts = [
        '{"a":"x","a":null,"b":{"c":1,"c":2}}',
        '{"a":NaN,"b":"{}"}',
        '{"a":"x"} junk',
        "{}",
    ]
    assert_same_rows(
        profile_json_keys(make_lake_lines_df(spark, texts)),
        [("a", 2, 1, 0, 1), ("b", 2, 1, 1, 0)],
    )


def test_encode_decode_round_trip_with_explicit_nulls(spark, tmp_path):
    events_df = lake(
        spark, [make_event('Süd "1"\n', "junk", 1e-7, no2=-3.5), make_event("0", None)]
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(encode_events(events_df, "event_seq"))

    messages_df = topic.read_with_sequence(spark)
    assert_same_rows(
        decode_events(messages_df, keep=["sequence_no"]), collect_rows(events_df)
    )
    key, value = (
        messages_df.filter("sequence_no = 2").select("msg_key", "msg_value").first()
    )
    assert key == b"0"
    assert json.loads(value) == {**dict.fromkeys(EVENT_FIELDS), "sensor_id": "0"}
