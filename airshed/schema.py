"""Column names, schemas and constants for the sensor data model."""

# The 24-hour PM2.5 standard in micrograms per cubic metre. An exceedance is strictly above it.
PM25_LIMIT = 35.0

# Placeholder for events with a missing sensor ID.
UNKNOWN_SENSOR = "unknown_sensor"

# A sensor event has three string fields and six measures, all nullable.
TEXT_FIELDS = ("event_time", "ingestion_time", "sensor_id")
MEASURES = ("pm25", "no2", "temperature", "humidity", "latitude", "longitude")
EVENT_FIELDS = TEXT_FIELDS + MEASURES
EVENT_SCHEMA = ", ".join(
    [f"{name} string" for name in TEXT_FIELDS] + [f"{name} double" for name in MEASURES]
)

# Redelivered topic messages keep the same ID. Arrival order is a total order across partitions.
MESSAGE_ID = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("broker_ts", *MESSAGE_ID)
ARRIVAL_SCHEMA = "broker_ts timestamp, topic string, partition_no int, offset_no bigint"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, msg_key binary, msg_value binary"

# The field in a lake line or serving row that stores the source message's arrival order.
ARRIVAL_KEY = "arrival"

# A serving row has a row key and six string cells in the measurement, location and time
# column families.
SERVING_FAMILIES = {
    "m": ("pm25", "no2"),
    "l": ("latitude", "longitude"),
    "t": ("event_date", "event_hour"),
}
SERVING_MEASURES = SERVING_FAMILIES["m"] + SERVING_FAMILIES["l"]
SERVING_CELLS = SERVING_MEASURES + SERVING_FAMILIES["t"]
SERVING_SCHEMA = "row_key string, " + ", ".join(
    f"{family} struct<{first_col}: string, {second_col}: string>"
    for family, (first_col, second_col) in SERVING_FAMILIES.items()
)
