-- Per zone, the silver demand row with the greatest (date, period).
select zone_id, settlement_date, settlement_period, nd, _extracted_at from silver_demand
qualify row_number() over (partition by zone_id order by settlement_date desc, settlement_period desc) = 1
