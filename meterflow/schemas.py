"""Declared schemas of every table the jobs read or write.

Schemas are always declared, never inferred, so that a malformed file fails
loudly instead of silently changing a column's type.
"""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

MINUTE_STORE = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("kw", T.StringType()),
    T.StructField("totalkwh", T.StringType()),
])

POWER_HOUR = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hr", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
])

AMMETER = T.StructType([
    T.StructField("pid", T.LongType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("position", T.StringType()),
])

POWER_HOUR_PREDICT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("hr", T.IntegerType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("p", T.DoubleType()),
])

# Rows the forecast jobs append: the run date as text, the hour, the meter and
# the forecast load in kW.
FORECAST = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("hr", T.IntegerType()),
    T.StructField("Meter_id", T.StringType()),
    T.StructField("P", T.DoubleType()),
])

TABLES = {
    "meter_messages": MESSAGES,
    "minute_payloads": PAYLOADS,
    "cc_payloads": PAYLOADS,
    "minute_store": MINUTE_STORE,
    "power_hour": POWER_HOUR,
    "power_hour_annex": POWER_HOUR,
    "ammeter": AMMETER,
    "power_hour_predict": POWER_HOUR_PREDICT,
}

# The 26 fields of a minute-feed record, in feed (and message) order.
MINUTE_FIELDS = (
    "time_stamp", "location", "KW", "totalKWH",
    "ch1_pf", "ch1_voltage", "ch1_current", "ch1_hz",
    "ch2_pf", "ch2_voltage", "ch2_current", "ch2_hz",
    "ch3_pf", "ch3_voltage", "ch3_current", "ch3_hz",
    "voltage12", "voltage23", "voltage31",
    "ch1_THDi", "ch2_THDi", "ch3_THDi",
    "ch1_THDv", "ch2_THDv", "ch3_THDv",
    "total_pf",
)

# Keys of a CC-feed record that the publish job uses: meter id, time text,
# current I, power P and power factor PF.
CC_METER, CC_TIME, CC_CURRENT, CC_POWER, CC_PF = "0", "1", "8", "11", "14"
CC_FIELDS = (CC_METER, CC_TIME, CC_CURRENT, CC_POWER, CC_PF)

MINUTE_TOPIC = "power_minute"
CC_TOPIC = "power_cc"
