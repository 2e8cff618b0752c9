-- Repeated (zone, date, period) keys in silver demand; nulls form their own group.
select zone_id, settlement_date, settlement_period, count(*) as n from silver_demand group by all having count(*) > 1
