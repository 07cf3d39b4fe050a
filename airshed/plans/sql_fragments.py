"""DuckDB SQL fragments shared by the ``_sql`` modules: cleaning rules and common CTEs.

They import nothing from the Spark code, so that shared logic cannot mask a bug there.
"""

from collections.abc import Callable

MEASURES = ("pm25", "no2", "temperature", "humidity", "latitude", "longitude")
STORED_MEASURES = ("pm25", "no2", "latitude", "longitude")
MESSAGE_ID = "topic, partition_no, offset_no"
ARRIVAL_ORDER = f"broker_ts, {MESSAGE_ID}"
ARRIVAL_ORDER_DESC = "broker_ts DESC, topic DESC, partition_no DESC, offset_no DESC"
STORED_CELLS = "m.pm25, m.no2, l.latitude, l.longitude, t.event_date, t.event_hour"


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def cleaned(text: str, null_tokens: str = "'null'") -> str:
    return f"CASE WHEN lower({trim_whitespace(text)}) NOT IN ('', {null_tokens}) THEN {trim_whitespace(text)} END"


def clean_published_text(text: str) -> str:
    return cleaned(text, "'null', 'none', 'nan'")


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    value = finite(f"TRY_CAST({trim_whitespace(text)} AS DOUBLE)")
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(text)}, '{decimal_pattern}') THEN {value} END"


def parse_timestamp(text: str, field: str = r"\d\d") -> str:
    time_pattern = f"{field}:{field}:{field}"
    timestamp_pattern = rf"{field}/{field}/\d{{4}} {time_pattern}( [AaPp][Mm])?|\d{{4}}-{field}-{field}([ T]{time_pattern})?"
    return f"""CASE WHEN regexp_full_match({trim_whitespace(text)}, '{timestamp_pattern}')
        THEN try_strptime(upper({trim_whitespace(text)}), ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M:%S',
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END"""


def parse_serving_time(text: str) -> str:
    return parse_timestamp(text, field=r"\d\d?")


def parse_batch_time(text: str) -> str:
    value = trim_whitespace(text)
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({value}, '\d{{4}}') THEN try_strptime({value}, '%Y')
        WHEN regexp_full_match({value}, '{iso_pattern}') THEN TRY_CAST({value} AS TIMESTAMP)
        WHEN regexp_full_match({value}, '{iso_pattern}(Z|[+-]\d\d:\d\d)')
            THEN {utc(f"TRY_CAST({value} AS TIMESTAMPTZ)")}
        ELSE {parse_timestamp(text)} END"""


def parse_report_date(text: str) -> str:
    date_prefix = (
        rf"regexp_extract({trim_whitespace(text)}, '^(\d\d/\d\d/\d{{4}})(\s|$)', 1)"
    )
    return f"coalesce({parse_timestamp(text)}, try_strptime({date_prefix}, '%m/%d/%Y'))::DATE"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def safe_id(sensor_id: str) -> str:
    return f"regexp_replace({cleaned(sensor_id)}, '[^0-9A-Za-z_-]+', '_', 'g')"


def row_key(sensor_id: str, timestamp: str) -> str:
    return f"{safe_id(sensor_id)} || '_' || strftime({timestamp}, '%Y%m%dT%H%M%S')"


def split_csv_line(line: str) -> str:
    return f"""[CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) AND {trim_whitespace(text)} LIKE '{{%' THEN {text}::JSON END"


def field(*keys: str) -> str:
    """Build SQL that extracts the first non-null of ``keys`` from the JSON ``payload`` as text."""
    return (
        "coalesce(" + ", ".join(f"""(payload ->> '$."{key}"')""" for key in keys) + ")"
    )


def decode_utf8(data: str) -> str:
    """Build SQL that decodes UTF-8, with one U+FFFD per maximal subpart of an invalid sequence."""
    continuation = "[89AB]."
    three_byte_prefix = f"(?:E0[AB].|E[1-9A-CEF]{continuation}|ED[89].)"
    four_byte_prefix = f"(?:F0[9AB].|F[1-3]{continuation}|F48.)"
    valid_sequence = f"[0-7].|(?:C[2-9A-F]|D.){continuation}|{three_byte_prefix}{continuation}|{four_byte_prefix}{continuation}{continuation}"
    sequences = f"regexp_extract_all(hex({data}), '{valid_sequence}|{three_byte_prefix}|{four_byte_prefix}(?:{continuation})?|..')"
    repaired = f"[if(regexp_full_match(piece, '{valid_sequence}'), piece, 'EFBFBD') FOR piece IN {sequences}]"
    return (
        f"coalesce(try(decode({data})), decode(unhex(array_to_string({repaired}, ''))))"
    )


def distance_km(left_alias: str, right_alias: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right_alias}.latitude - {left_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
        * pow(sin(radians({right_alias}.longitude - {left_alias}.longitude) / 2), 2))))"""


def build_select_list(
    columns: tuple[str, ...], build_expr: Callable[[str], str]
) -> str:
    """Build a SELECT list with ``build_expr(name) AS name`` for each name in ``columns``."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def percentile(value: str, percent: int) -> str:
    return f"list({value} ORDER BY {value})[({percent} * count(*) + 99) // 100]"


def runs(source_table: str, same_run_condition: str) -> str:
    """Build the ``runs`` CTE, incrementing ``run_no`` unless ``same_run_condition`` is true."""
    window_clause = (
        "WINDOW series AS (PARTITION BY sensor_id ORDER BY event_ts, event_seq)"
    )
    return f"""
marked AS (SELECT *, NOT coalesce({same_run_condition}, false) AS opens FROM {source_table} {window_clause}),
runs AS (SELECT *, count(*) FILTER (opens) OVER series AS run_no FROM marked {window_clause})"""


RUN_BOUNDS = """sensor_id, first(event_seq ORDER BY event_ts, event_seq) AS first_seq,
    min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS reading_count"""

VALID_POSITION = """latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)"""

TIMED_EVENTS = f"""
timed_events AS MATERIALIZED (
    SELECT *, event_ts::DATE AS event_date
    FROM (SELECT event_seq, sensor_id, ingestion_time, {parse_timestamp("event_time")} AS event_ts,
                 {build_select_list(MEASURES, finite)}
          FROM lake_events)
    WHERE event_ts IS NOT NULL),
readings AS (FROM timed_events WHERE pm25 IS NOT NULL)"""

VISIBLE_LINES = f"""
visible_lines AS MATERIALIZED (
    SELECT line_id, file_path, {trim_whitespace("line_text")} AS line,
           {parse_json_object("line_text")} AS payload,
           regexp_matches(file_path, '(^|/)part[^/]*$') AS in_part_file
    FROM lake_lines
    WHERE NOT regexp_matches(file_path, '(^|/)[_.]'))"""

_LINE_TIME = field("event_time", "timestamp", "time", "measurement_time")
_LINE_SENSOR = field("sensor_id", "datasourceid", "node_id", "site_id", "device_id")
LINE_EVENTS = f"""{VISIBLE_LINES},
split_lines AS MATERIALIZED (
    SELECT line_id, if(line LIKE '{{%', 'json', 'csv') AS line_format, payload,
           CASE WHEN line NOT LIKE '{{%' THEN {split_csv_line("line")} END AS cells
    FROM visible_lines WHERE line <> ''),
raw_events AS MATERIALIZED (
    SELECT line_id, line_format,
           line_format = 'csv' AND (
               len(cells) < 25
               OR regexp_replace(lower(cells[1]), '[^a-z0-9_]', '', 'g')
                   IN ('datasourceid', 'sensorid', 'sensor_id')
               OR regexp_replace(lower(cells[2]), '[^a-z0-9_]', '', 'g')
                   IN ('time', 'timestamp', 'measurementtime')) AS rejected,
           if(rejected, NULL, coalesce(cells[2], {_LINE_TIME})) AS event_time,
           if(rejected, NULL, coalesce(cells[1], {_LINE_SENSOR})) AS sensor_id,
           if(rejected, NULL,
              coalesce(cells[25], {field("pm25", "pm2_5", "pm2.5", "pm2_5_value")})) AS pm25,
           if(rejected, NULL, coalesce(cells[23], {field("no2", "no2_value")})) AS no2
    FROM split_lines),
line_events AS MATERIALIZED (
    SELECT line_id, line_format, rejected, {build_select_list(("event_time", "sensor_id"), cleaned)},
           {build_select_list(("pm25", "no2"), number)}, {parse_report_date("raw_events.event_time")} AS event_date
    FROM raw_events)"""

JSON_MEASUREMENT = f"""
    {cleaned(f"coalesce(nullif({field('event_time')}, ''), {field('timestamp')})")} AS event_time,
    {build_select_list(("sensor_id", *STORED_MEASURES), lambda name: cleaned(field(name)))}"""

EXPORT_HEADERS = """
headers AS (
    SELECT file_id, min(line_id) AS header_id,
           regexp_replace(arg_min(line_text, line_id), '^' || chr(65279), '') AS header
    FROM export_lines GROUP BY file_id)"""

# Requires a preceding ``headers`` CTE with the columns file_id, header_id and header.
HEADER_CELLS = f"""
header_cells AS (
    SELECT *, trim(regexp_replace(lower(original_name), '[^a-z0-9]+', '_', 'g'), '_') AS snake_name
    FROM (SELECT file_id, (generate_subscripts(cells, 1) - 1)::INT AS cell_no,
                 unnest(cells) AS original_name
          FROM (SELECT file_id, {split_csv_line("header")} AS cells FROM headers WHERE header <> '')))"""

COLUMN_MAPPINGS = rf"""{HEADER_CELLS},
spellings AS (
    SELECT unnest(rule_sets) AS rule_set, field_name, string_split(names, ' ') AS names FROM (VALUES
    (['ingest'], 'time', 'timestamp measurementtime measurementdate date time'),
    (['ingest'], 'sensor', 'sensorid siteid nodeid deviceid datasourceid'),
    (['ingest'], 'pm25', 'pm25 pm25value pm25concmassindividualvalue'),
    (['ingest'], 'no2', 'no2 no2value no2concindividualvalue'),
    (['ingest'], 'temperature', 'temperature temp temperatureambientindividualvalue'),
    (['ingest'], 'humidity', 'humidity relativehumidity relhumidambientindividualvalue'),
    (['ingest', 'batch', 'serving'], 'latitude', 'latitude lat'),
    (['ingest'], 'longitude', 'longitude lon lng'),
    (['batch', 'serving'], 'longitude', 'longitude lon'),
    (['batch', 'serving'], 'time',
        'time timestamp measurement_time measurementdate measurement_date date'),
    (['serving'], 'sensor', 'datasourceid sensor_id sensorid node_id site_id'),
    (['batch'], 'sensor', 'datasourceid sensor_id sensorid sensor_name node_id site_id'),
    (['serving'], 'pm25', 'pm2_5concmassindividual_value pm25 pm2_5 pm2_5_value'),
    (['batch'], 'pm25', 'pm2_5concmassindividual_value pm25 pm2_5 pm2_5_value pm2_5conc_value'),
    (['batch', 'serving'], 'no2', 'no2concindividual_value no2 no2_value'),
    (['batch'], 'sensor_name', 'sensor_name sensorname site_name')
    ) AS listed(rule_sets, field_name, names)),
named_cells AS (
    SELECT file_id, rule_set, field_name, names, cell_no,
           if(rule_set = 'ingest',
              regexp_replace(lower(original_name), '[^\pL\pN]', '', 'g'), snake_name) AS name
    FROM header_cells, spellings),
matches AS (
    SELECT *, list_position(names, name) AS exact_rank,
           list_position([contains(name, spelling) FOR spelling IN names], true) AS partial_rank,
           max(cell_no) OVER (PARTITION BY file_id, rule_set, field_name, name) AS last_namesake
    FROM named_cells),
bindings AS (
    SELECT file_id, header_id, rule_set, field_name, coalesce(
        first(if(rule_set = 'batch', cell_no, last_namesake) ORDER BY exact_rank, cell_no)
            FILTER (exact_rank IS NOT NULL),
        first(if(rule_set = 'serving', last_namesake, cell_no) ORDER BY partial_rank, cell_no)
            FILTER (partial_rank IS NOT NULL)) AS cell_no
    FROM (FROM headers, spellings) LEFT JOIN matches USING (file_id, rule_set, field_name)
    GROUP BY file_id, header_id, rule_set, field_name),
bound_files AS (
    SELECT file_id, header_id, rule_set,
           map_from_entries(list((field_name, cell_no + 1))) AS places,
           bool_and(cell_no IS NOT NULL OR rule_set = 'ingest' OR (rule_set = 'batch'
               AND field_name NOT IN ('time', 'sensor', 'pm25', 'no2'))) AS file_accepted
    FROM bindings GROUP BY file_id, header_id, rule_set)"""


def get_mapped_cell(name: str) -> str:
    """Build SQL that looks up an event field in ``cells`` using the ``places`` index map."""
    field_name = {"event_time": "time", "sensor_id": "sensor"}.get(name, name)
    return f"cells[places['{field_name}']]"


def build_mapped_export_ctes(rule_set: str) -> str:
    return f"""{EXPORT_HEADERS}, {COLUMN_MAPPINGS},
bound_lines AS MATERIALIZED (
    SELECT line_id, places, {split_csv_line("line_text")} AS cells
    FROM export_lines JOIN bound_files USING (file_id)
    WHERE rule_set = '{rule_set}' AND file_accepted AND line_id > header_id AND line_text <> '')"""
