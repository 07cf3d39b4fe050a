"""Pollution reports over events with ``event_date``, ``sensor_id``, ``pm25`` and ``no2``.

All reports are simple aggregations, which Spark partially aggregates before the shuffle, so data
skew (such as one sensor sending a third of all readings) adds no extra cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from airshed.operators.events import filter_finite_coordinates, with_finite_measures
from airshed.operators.frames import union_all
from airshed.schema import PM25_LIMIT

# Counter names for rejected lines and for events missing a report's key or measure.
REJECTED_COUNTER = "InvalidInputRows"
INCOMPLETE_COUNTERS = {"pm25": "InvalidPM25Rows", "no2": "InvalidNO2Rows"}

_COLUMN_TYPES = {
    "event_date": "date",
    "sensor_id": "string",
    "avg_pm25": "double",
    "avg_no2": "double",
    "exceedance_count": "bigint",
}


def mean_pollutants() -> list[Column]:
    """Return the ``avg_pm25`` and ``avg_no2`` aggregates."""
    return [avg("pm25").alias("avg_pm25"), avg("no2").alias("avg_no2")]


def exceedance_count(threshold: float = PM25_LIMIT) -> Column:
    """Return an aggregate counting PM2.5 readings strictly above ``threshold``."""
    return count_if(col("pm25") > threshold).alias("exceedance_count")


@dataclass(frozen=True)
class Report:
    """A two-column report that aggregates ``measure`` by ``key`` into the metric ``figure``."""

    name: str
    key: str
    measure: str
    figure: str

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL types of the key and metric columns."""
        return {name: _COLUMN_TYPES[name] for name in (self.key, self.figure)}

    def compute(self, events: DataFrame, threshold: float = PM25_LIMIT) -> DataFrame:
        """Compute this report. To compute several in a single pass, use :func:`summarise`."""
        valid_events = events.filter(
            col(self.key).isNotNull() & col(self.measure).isNotNull()
        )
        return self.pick(summarise(valid_events, [self], threshold))

    def pick(self, summary: DataFrame) -> DataFrame:
        """Select this report's rows from a summary, omitting keys with no contributing values."""
        metric = col(self.figure)
        has_metric = (
            metric > 0 if self.figure == "exceedance_count" else metric.isNotNull()
        )
        return summary.filter(col(self.key).isNotNull() & has_metric).select(
            self.key, metric
        )


AVG_PM25_BY_DAY = Report("avg_pm25_by_day", "event_date", "pm25", "avg_pm25")
AVG_PM25_BY_SENSOR = Report("avg_pm25_by_sensor", "sensor_id", "pm25", "avg_pm25")
AVG_NO2_BY_SENSOR = Report("avg_no2_by_sensor", "sensor_id", "no2", "avg_no2")
PM25_EXCEEDANCES = Report("pm25_exceedances", "sensor_id", "pm25", "exceedance_count")
LAKE_REPORTS = (AVG_PM25_BY_DAY, AVG_NO2_BY_SENSOR, PM25_EXCEEDANCES)


def summarise(
    events: DataFrame,
    reports: Sequence[Report],
    threshold: float = PM25_LIMIT,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the reports' metrics and any ``extra`` aggregates in one pass over ``events``.

    In each row, ``grouped_by`` names the grouping key and the other key columns are null.
    """
    avg_pm25, avg_no2 = mean_pollutants()
    aggs = {
        "avg_pm25": avg_pm25,
        "avg_no2": avg_no2,
        "exceedance_count": exceedance_count(threshold),
    }
    metrics = {report.figure: aggs[report.figure] for report in reports}
    keys = list(dict.fromkeys(report.key for report in reports))
    grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    return events.groupingSets([[key] for key in keys], *keys).agg(
        grouped_by.alias("grouped_by"), *metrics.values(), *extra
    )


def line_count_aggs(reports: Sequence[Report]) -> list[Column]:
    """Return the extra aggregates over extracted lake lines that :func:`reject_counters` needs."""
    measures = dict.fromkeys(report.measure for report in reports)
    return [
        count_if("rejected").alias("rejected_lines"),
        count_if(~col("rejected")).alias("events"),
        *[count(measure).alias(f"{measure}_values") for measure in measures],
    ]


def reject_counters(summary: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Count the lines excluded from each report by reason, including zero counts."""

    def build_counter(report: Report, name: str, line_count: Column) -> Column:
        total = F.sum(when(col("grouped_by") == report.key, line_count))
        return struct(
            lit(report.name).alias("report"),
            lit(name).alias("counter"),
            coalesce(total, lit(0)).alias("line_count"),
        )

    counters = []
    for report in reports:
        valid_count = when(
            col(report.key).isNotNull(), col(f"{report.measure}_values")
        ).otherwise(0)
        counters += [
            build_counter(report, REJECTED_COUNTER, col("rejected_lines")),
            build_counter(
                report, INCOMPLETE_COUNTERS[report.measure], col("events") - valid_count
            ),
        ]
    return summary.agg(array(*counters).alias("counters")).select(inline("counters"))


def first_non_null(column: str, order_by: str) -> Column:
    """Return an aggregate for the first non-null value of ``column`` by ``order_by``."""
    return min_by(column, when(col(column).isNotNull(), col(order_by))).alias(column)


def sensor_map(events: DataFrame, order_by: str = "event_seq") -> DataFrame:
    """Return each sensor's first position and pollutant means, using only geolocated events.

    Pollutant columns missing from the input are omitted.
    """
    geolocated = with_finite_measures(
        filter_finite_coordinates(events).filter(col("sensor_id").isNotNull())
    )
    return geolocated.groupBy("sensor_id").agg(
        *[min_by(name, order_by).alias(name) for name in ("latitude", "longitude")],
        *[
            avg(name).alias(f"avg_{name}")
            for name in ("pm25", "no2")
            if name in events.columns
        ],
    )


def sensor_totals(events: DataFrame, threshold: float = PM25_LIMIT) -> DataFrame:
    """Aggregate dashboard metrics per sensor, with an extra row for any null ``sensor_id``."""
    return events.groupBy("sensor_id").agg(
        count("*").alias("event_count"),
        count("pm25").alias("pm25_count"),
        F.sum("pm25").alias("pm25_sum"),
        avg("pm25").alias("avg_pm25"),
        exceedance_count(threshold),
    )


def headline_figures(totals: DataFrame) -> DataFrame:
    """Roll up :func:`sensor_totals` to one row, including an exact distinct sensor count."""
    return totals.agg(
        coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
        count("sensor_id").alias("sensor_count"),
        try_divide(F.sum("pm25_sum"), F.sum("pm25_count")).alias("avg_pm25"),
        coalesce(F.sum("exceedance_count"), lit(0)).alias("exceedance_count"),
    )


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union named two-column reports into ``report``, ``report_key`` and ``report_value``."""
    return union_all(
        df.select(
            lit(name).alias("report"),
            df[0].cast("string").alias("report_key"),
            df[1].cast("double").alias("report_value"),
        )
        for name, df in reports.items()
    )
