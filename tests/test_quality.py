"""Each kind of quality rule fails on dirty made-up rows and passes on clean ones."""

import datetime as dt

from gridlake.operators import quality as Q
from gridlake.plans import rules

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_each_check_kind_counts_failures(spark):
    demand = spark.createDataFrame(
        [(1, D1, 1, 10.0), (1, D1, 1, 11.0), (1, D1, 60, None), (None, None, None, 1.0), (None, None, None, 2.0)],
        "zone_id bigint, settlement_date date, settlement_period int, nd double",
    )
    dim = spark.createDataFrame([(20240101, D1), (20240101, D2)], "date_key int, full_date date")
    fact = spark.createDataFrame([(20240101,), (20240199,), (None,)], "date_key int")
    rule_set = [
        Q.Rule("d", "not_null", ("nd",)),
        Q.Rule("d", "accepted_values", ("settlement_period",), values=tuple(range(1, 49))),
        Q.Rule("d", "unique_combination", ("zone_id", "settlement_date", "settlement_period")),
        Q.Rule("dim", "unique", ("date_key",)),
        Q.Rule("dim", "unique", ("full_date",)),
        Q.Rule("f", "relationships", ("date_key",), parent=("dim", "date_key")),
    ]
    report = Q.quality_report(spark, {"d": demand, "dim": dim, "f": fact}, rule_set)
    got = {(r.model, r.check, r.column): (r.failures, r.passed) for r in report.collect()}
    assert got == {
        ("d", "not_null", "nd"): (1, False),
        ("d", "accepted_values", "settlement_period"): (1, False),
        ("d", "unique_combination", "zone_id,settlement_date,settlement_period"): (2, False),
        ("dim", "unique", "date_key"): (1, False),
        ("dim", "unique", "full_date"): (0, True),
        ("f", "relationships", "date_key"): (1, False),
    }


def test_failed_silver_rule_blocks_its_gold_table(spark):
    report = spark.createDataFrame(
        [("silver_demand", "not_null", "nd", 3, False), ("silver_carbon_intensity", "not_null", "index", 0, True)],
        Q.REPORT_SCHEMA,
    )
    blocked = {r.model for r in Q.blocked_models(report, rules.warehouse_rules()).collect()}
    assert blocked == {"fct_demand_halfhourly"}


def test_declared_rule_count():
    rs = rules.warehouse_rules()
    kinds = {}
    for r in rs:
        kinds[r.check] = kinds.get(r.check, 0) + 1
    assert kinds == {"not_null": 75, "accepted_values": 5, "unique_combination": 4, "unique": 2, "relationships": 1}
