"""Late landings, archives and withdrawals change a built warehouse as a build from the start would."""

import datetime as dt

import pytest

from gridlake.plans import corrections, history, silver
from gridlake.plans.warehouse import (
    Warehouse,
    build_agg_daily_carbon,
    read_quarantine,
    read_silver_carbon,
    read_silver_demand,
)
from gridlake.schemas import CARBON_RAW, DEMAND_ARCHIVE
from gridlake.sources import storage
from rows import STAMP, demand_frame, demand_row

END = "2024-12-31"
HOUR = dt.timedelta(hours=1)

FIRST = [
    demand_row(landing="2024-01-02", date="2024-01-01", nd="100"),
    demand_row(landing="2024-01-02", date="2024-01-01", period="2", nd="200"),
    demand_row(landing="2024-02-02", date="2024-02-01", nd="300"),
    demand_row(landing="2024-02-02", date="2024-02-01", period="0"),
]
# Landed on 2024-02-03: a revision of January, a new February half-hour, a repeat of an older row and a reject.
SECOND = [
    demand_row(landing="2024-02-03", date="2024-01-01", nd="111", stamp=STAMP + HOUR),
    demand_row(landing="2024-02-03", date="2024-02-02", nd="400", stamp=STAMP + HOUR),
    demand_row(landing="2024-02-03", date="2024-02-01", nd="5", stamp=STAMP - HOUR),
    demand_row(landing="2024-02-03", date=None),
]


def reading(start, actual, landing="2024-01-05", forecast=10, stamp=STAMP):
    end = f"{dt.datetime.fromisoformat(start) + dt.timedelta(minutes=30):%Y-%m-%dT%H:%MZ}"
    return (dt.date.fromisoformat(landing), 1, f"{start}Z", end, (forecast, actual, "low"), stamp)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def tables(spark, wh):
    return [
        rows_of(read_silver_demand(spark, wh)), rows_of(read_silver_carbon(spark, wh)), rows_of(read_quarantine(spark, wh)),
        *[rows_of(storage.read(spark, wh.gold(t))) for t in ("fct_demand_halfhourly", "agg_daily_carbon")],
    ]


def folders(spark, wh, name):
    return dict(storage.current(spark, wh.gold(name)).partitions)


def archive_frame(spark):
    names = [f.name for f in DEMAND_ARCHIVE.fields]

    def row(day, period, nd, stamp):
        values = {"target_date": dt.date(2024, 2, 2), "zone_id": 1, "SETTLEMENT_DATE": day, "SETTLEMENT_PERIOD": period, "ND": nd, "_extracted_at": stamp}
        return tuple(values.get(n) for n in names)

    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([
        row(day, 1, 90, STAMP - HOUR), row(day, 2, 250, STAMP + HOUR), row(dt.date(2023, 12, 31), 1, 7, STAMP), row(None, 1, 7, STAMP), row(day, 0, 7, STAMP),
    ], DEMAND_ARCHIVE)


def test_history_rebuilds_every_past_state(spark, tmp_path):
    figures = ["1", "1", "2", "2", "1", None, None, "3"]
    rows = [demand_row(nd=v, stamp=STAMP + k * HOUR) for k, v in enumerate(figures)]
    rows += [demand_row(nd="0", stamp=STAMP + 2 * HOUR), demand_row(period="5", nd="8", stamp=STAMP + 3 * HOUR), demand_row(period="0")]
    frame = demand_frame(spark, rows + rows[:4])
    stored = history.store_demand_history(spark, Warehouse(str(tmp_path / "wh")), frame)
    versions = sorted((r.version, r.nd, (r.valid_from, r.valid_to)) for r in stored.where("settlement_period = 1").collect())
    assert [v[:2] for v in versions] == [(1, 1.0), (2, 2.0), (3, 1.0), (4, None), (5, 3.0)]
    assert [v[2][1] for v in versions] == [v[2][0] for v in versions[1:]] + [None]
    for k in range(-1, len(figures) + 1):
        moment = STAMP + k * HOUR
        known = silver.silver_demand(frame.where(frame._extracted_at <= moment))
        past = history.demand_as_of(stored, moment)
        assert rows_of(past) == rows_of(known.select(*past.columns))


def test_malformed_intervals_are_repaired_or_set_aside(spark, tmp_path):
    def raw(start, end, actual=5):
        return (dt.date(2024, 1, 5), 1, start, end, None if actual is None else (1, actual, "low"), STAMP)

    rows = [
        raw("2024-01-05T00:30Z", "2024-01-05T01:00Z"), raw(" 2024-1-5 2:00:00+01:00", None), raw("", "2024-01-05T02:00Z\n"),
        raw("2024-02-30T00:00Z", "x"), raw("2024-01-05T03:00Z", "2024-01-05T03:31Z"), raw("2024-01-05T04:00Z", "2024-01-05T04:30Z", None),
        raw("2024-01-05T24:00Z", "2024-01-05T23:59:60Z"), raw("2024-01-04T20:00:00-05:30", "2024-01-05T02:00Z"),
    ]
    wh, frame = Warehouse(str(tmp_path / "wh")), spark.createDataFrame(rows, CARBON_RAW)
    for _ in range(2):
        got = corrections.repair_carbon_readings(spark, wh, frame, "backlog", END)
        assert sorted(f"{r.from_ts:%H:%M}-{r.to_ts:%H:%M}" for r in got.collect()) == ["00:30-01:00", "01:00-01:30", "01:30-02:00"]
        held = storage.read(spark, wh.quarantine_carbon)
        assert sorted(r.reason for r in held.collect()) == ["missing_actual", "not_half_hour", "unreadable_interval", "unreadable_interval"]
    strict = silver.quarantine_carbon(frame)
    assert [r.reason for r in strict.collect()] == ["bad_from", "bad_from", "bad_from", "missing_actual", "bad_from", "bad_from"]
