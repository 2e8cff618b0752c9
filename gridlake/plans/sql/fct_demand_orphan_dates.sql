-- Fact rows whose non-null date key has no calendar row.
select date_key, zone_id, settlement_date, settlement_period from fct_demand_halfhourly
where date_key is not null and date_key not in (select date_key from dim_date)
