"""Small made-up feed rows for tests."""

import datetime as dt

from gridlake.schemas import DEMAND_FIELDS, DEMAND_RAW

STAMP = dt.datetime(2024, 1, 2, 6, 0, tzinfo=dt.timezone.utc)


def demand_row(zone=1, landing="2024-01-02", date="2024-01-01", period="1", nd="100", stamp=STAMP, **measures):
    values = {f: None for f in DEMAND_FIELDS}
    values.update(SETTLEMENT_DATE=date, SETTLEMENT_PERIOD=period, ND=nd)
    values.update({k.upper(): v for k, v in measures.items()})
    return (dt.date.fromisoformat(landing), zone, *[values[f] for f in DEMAND_FIELDS], stamp)


def demand_frame(spark, rows):
    return spark.createDataFrame(rows, DEMAND_RAW)
