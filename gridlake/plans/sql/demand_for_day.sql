-- National demand of every half-hour of 2024-01-15, per zone.
select zone_id, settlement_period, nd from fct_demand_halfhourly where settlement_date = date '2024-01-15'
