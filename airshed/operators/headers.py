"""Map the columns of an export to canonical fields.

A field binds to the column whose normalised name equals one of its aliases, tried in order;
failing that, to the first column whose name contains one. The substring pass matches
``GPS Latitude``, but it can also bind ``lat`` to ``relative_humidity``, so every job reports its
mapping and ``exact_only`` disables that pass.

Headers stored as data, one row per file, are bound with column expressions. A DataFrame's own
column names are bound on the driver while its plan is built.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    btrim,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    reverse,
    sequence,
    size,
    transform,
    transform_values,
    when,
)

from airshed.errors import MissingColumnError

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]+"
_DEFAULT_COLUMN_NAME = "column"


@dataclass(frozen=True)
class HeaderRules:
    """A job's rules for matching header columns to fields."""

    name: str
    spellings: Mapping[str, tuple[str, ...]]
    required: tuple[str, ...] = ()
    # Strip punctuation before comparing names instead of replacing it with underscores.
    drops_punctuation: bool = False
    # Whether duplicate column names resolve to the last occurrence, in the exact and partial passes.
    last_exact_wins: bool = False
    last_partial_wins: bool = False
    exact_only: bool = False


# The header aliases that each job accepts for each field, in priority order.
INGEST_RULES = HeaderRules(
    name="ingest",
    spellings={
        "time": ("timestamp", "measurementtime", "measurementdate", "date", "time"),
        "sensor": ("sensorid", "siteid", "nodeid", "deviceid", "datasourceid"),
        "pm25": ("pm25", "pm25value", "pm25concmassindividualvalue"),
        "no2": ("no2", "no2value", "no2concindividualvalue"),
        "temperature": ("temperature", "temp", "temperatureambientindividualvalue"),
        "humidity": ("humidity", "relativehumidity", "relhumidambientindividualvalue"),
        "latitude": ("latitude", "lat"),
        "longitude": ("longitude", "lon", "lng"),
    },
    drops_punctuation=True,
    last_exact_wins=True,
)
SERVING_RULES = HeaderRules(
    name="serving",
    spellings={
        "time": (
            "time",
            "timestamp",
            "measurement_time",
            "measurementdate",
            "measurement_date",
            "date",
        ),
        "sensor": ("datasourceid", "sensor_id", "sensorid", "node_id", "site_id"),
        "pm25": ("pm2_5concmassindividual_value", "pm25", "pm2_5", "pm2_5_value"),
        "no2": ("no2concindividual_value", "no2", "no2_value"),
        "latitude": ("latitude", "lat"),
        "longitude": ("longitude", "lon"),
    },
    required=("time", "sensor", "pm25", "no2", "latitude", "longitude"),
    last_exact_wins=True,
    last_partial_wins=True,
)
BATCH_RULES = HeaderRules(
    name="batch",
    spellings={
        **SERVING_RULES.spellings,
        "sensor": (
            "datasourceid",
            "sensor_id",
            "sensorid",
            "sensor_name",
            "node_id",
            "site_id",
        ),
        "pm25": (*SERVING_RULES.spellings["pm25"], "pm2_5conc_value"),
        "sensor_name": ("sensor_name", "sensorname", "site_name"),
    },
    required=("time", "sensor", "pm25", "no2"),
)
ALL_RULES = (INGEST_RULES, BATCH_RULES, SERVING_RULES)


def get_event_column_name(field: str) -> str:
    """Return the event schema's column name for a bound field."""
    return {"time": "event_time", "sensor": "sensor_id"}.get(field, field)


def bind_headers(headers_df: DataFrame, rules: HeaderRules) -> DataFrame:
    """Bind fields to the columns in each row's ``header`` array.

    Adds ``positions``, a map from each field to its column index or null, and
    ``missing_fields``, the required fields with no matching column.
    """
    names = col("normalised")
    normalise = (
        _normalise_alphanumeric if rules.drops_punctuation else _snake_case_column
    )

    def find_position(name: Column, prefer_last: bool) -> Column:
        if prefer_last:
            return size(names) - array_position(reverse(names), name)
        return array_position(names, name) - 1

    def bind_field(_field: Column, aliases: Column) -> Column:
        position = find_position(
            get(array_intersect(aliases, names), 0), rules.last_exact_wins
        )
        if not rules.exact_only:
            partial_matches = transform(
                aliases, lambda alias: F.filter(names, lambda n: n.contains(alias))
            )
            partial_position = find_position(
                get(flatten(partial_matches), 0), rules.last_partial_wins
            )
            position = coalesce(position, partial_position)
        return position.cast("int")

    aliases_by_field = map_from_arrays(
        lit(list(rules.spellings)),
        lit([list(aliases) for aliases in rules.spellings.values()]),
    )
    required = lit(list(rules.required)).cast("array<string>")
    return (
        headers_df.withColumn("normalised", transform("header", normalise))
        .withColumn("positions", transform_values(aliases_by_field, bind_field))
        .withColumn(
            "missing_fields", F.filter(required, lambda f: col("positions")[f].isNull())
        )
        .drop("normalised")
    )


def to_unique_names(header: Column) -> Column:
    """Convert a header array to snake case; duplicates get the first unused ``_2``, ``_3``, etc."""

    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(used_names) + 2)
        candidates = transform(suffixes, lambda suffix: concat_ws("_", name, suffix))
        first_unused = get(array_except(candidates, used_names), 0)
        unique_name = when(array_contains(used_names, name), first_unused).otherwise(
            name
        )
        return array_append(used_names, unique_name)

    def to_base_name(cell: Column) -> Column:
        return regexp_replace(_snake_case_column(cell), r"\A\z", _DEFAULT_COLUMN_NAME)

    return aggregate(
        transform(header, to_base_name),
        array().cast("array<string>"),
        append_unique_name,
    )


def bind_columns(columns: Sequence[str], rules: HeaderRules) -> dict[str, int | None]:
    """Map each field to its index in ``columns``, raising if a required field has no match."""
    names = [_snake_case_name(column) for column in columns]
    if rules.drops_punctuation:
        names = ["".join(filter(str.isalnum, column.lower())) for column in columns]
    last_index_by_name = {name: index for index, name in enumerate(names)}
    match_passes = [
        (str.__eq__, rules.last_exact_wins),
        (str.__contains__, rules.last_partial_wins),
    ]

    def find_position(aliases: tuple[str, ...]) -> int | None:
        matches = (
            last_index_by_name[name] if prefer_last else index
            for is_match, prefer_last in match_passes[: 1 if rules.exact_only else 2]
            for alias in aliases
            for index, name in enumerate(names)
            if is_match(name, alias)
        )
        return next(matches, None)

    positions = {
        field: find_position(aliases) for field, aliases in rules.spellings.items()
    }
    missing = [field for field in rules.required if positions[field] is None]
    if missing:
        raise MissingColumnError(
            f"No column holds {', '.join(missing)} among {list(columns)}."
        )
    return positions


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns using the same rules as :func:`to_unique_names`."""
    used_names: list[str] = []
    for column in df.columns:
        base = _snake_case_name(column) or _DEFAULT_COLUMN_NAME
        candidates = chain([base], (f"{base}_{suffix}" for suffix in count(2)))
        used_names.append(next(name for name in candidates if name not in used_names))
    return df.toDF(*used_names)


def _snake_case_column(name: Column) -> Column:
    return btrim(regexp_replace(lower(name), _NON_ALPHANUMERIC_PATTERN, "_"), lit("_"))


def _snake_case_name(name: str) -> str:
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "_", name.lower()).strip("_")


def _normalise_alphanumeric(name: Column) -> Column:
    return regexp_replace(lower(name), r"[^\p{L}\p{N}]", "")
