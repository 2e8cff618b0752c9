"""Fixed schemas, column lists and keys of the two half-hourly feeds.

Every layer reads and writes with these explicit schemas, so a landed file that
lacks a field reads that field as null instead of changing the table's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Demand measures in feed order. The first seven are typed as double in silver,
# the other thirteen (storage, transfer and the ten interconnector flows) as bigint.
DOUBLE_MEASURES = [
    "nd",
    "tsd",
    "england_wales_demand",
    "embedded_wind_generation",
    "embedded_wind_capacity",
    "embedded_solar_generation",
    "embedded_solar_capacity",
]
BIGINT_MEASURES = [
    "non_bm_stor",
    "pump_storage_pumping",
    "scottish_transfer",
    "ifa_flow",
    "ifa2_flow",
    "britned_flow",
    "moyle_flow",
    "east_west_flow",
    "nemo_flow",
    "nsl_flow",
    "eleclink_flow",
    "viking_flow",
    "greenlink_flow",
]
MEASURES = DOUBLE_MEASURES + BIGINT_MEASURES

# The ten interconnector flows, positive for import.
INTERCONNECTOR_FLOWS = [
    "ifa_flow",
    "ifa2_flow",
    "britned_flow",
    "moyle_flow",
    "east_west_flow",
    "nemo_flow",
    "nsl_flow",
    "eleclink_flow",
    "viking_flow",
    "greenlink_flow",
]

# Upper-case field names of one demand record, as the feed sends them.
DEMAND_FIELDS = ["SETTLEMENT_DATE", "SETTLEMENT_PERIOD"] + [m.upper() for m in MEASURES]

# Accepted carbon-intensity index bands, exact text.
CARBON_BANDS = ["very low", "low", "moderate", "high", "very high"]

# Settlement periods accepted into silver (a 24-hour day of half-hours).
PERIOD_LO, PERIOD_HI = 1, 48

# First day of the calendar dimension.
CALENDAR_START = "2001-01-01"

# Years for which the demand archive publishes data.
ARCHIVE_FIRST_YEAR, ARCHIVE_LAST_YEAR = 2001, 2026

DEMAND_KEY = ["zone_id", "settlement_date", "settlement_period"]
CARBON_KEY = ["zone_id", "from_ts"]

INTENSITY = T.StructType(
    [
        T.StructField("forecast", T.LongType()),
        T.StructField("actual", T.LongType()),
        T.StructField("index", T.StringType()),
    ]
)

DEMAND_RAW = T.StructType(
    [T.StructField("target_date", T.DateType()), T.StructField("zone_id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in DEMAND_FIELDS]
    + [T.StructField("_extracted_at", T.TimestampType())]
)

CARBON_RAW = T.StructType(
    [
        T.StructField("target_date", T.DateType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("intensity", INTENSITY),
        T.StructField("_extracted_at", T.TimestampType()),
    ]
)

# Older demand landings, stored by another loader with the feed's types and without the two newest flows.
DEMAND_ARCHIVE = T.StructType(
    [
        T.StructField("target_date", T.DateType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("SETTLEMENT_DATE", T.DateType()),
        T.StructField("SETTLEMENT_PERIOD", T.LongType()),
    ]
    + [T.StructField(m.upper(), T.LongType()) for m in MEASURES if m not in ("viking_flow", "greenlink_flow")]
    + [T.StructField("_extracted_at", T.TimestampType())]
)

SILVER_DEMAND = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("settlement_date", T.DateType()),
        T.StructField("settlement_period", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in DOUBLE_MEASURES]
    + [T.StructField(m, T.LongType()) for m in BIGINT_MEASURES]
    + [T.StructField("_extracted_at", T.TimestampType())]
)

SILVER_CARBON = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("from_ts", T.TimestampNTZType()),
        T.StructField("to_ts", T.TimestampNTZType()),
        T.StructField("forecast_gco2_per_kwh", T.LongType()),
        T.StructField("actual_gco2_per_kwh", T.LongType()),
        T.StructField("index", T.StringType()),
        T.StructField("_extracted_at", T.TimestampType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

GRID_ZONES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("zone_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("zone_kind", T.StringType()),
        T.StructField("typical_demand_mw", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

EXTRACT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PAYLOAD_STATUS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_records", T.IntegerType()),
    ]
)

# Input tables by name, with the schema each is read with.
TABLE_SCHEMAS = {
    "demand_records": DEMAND_RAW,
    "carbon_records": CARBON_RAW,
    "demand_archive": DEMAND_ARCHIVE,
    "carbon_backlog": CARBON_RAW,
    "demand_payloads": PAYLOADS,
    "carbon_payloads": PAYLOADS,
    "grid_zones": GRID_ZONES,
    "extract_requests": EXTRACT_REQUESTS,
}
