with first as (select zone_id, settlement_date, min(_extracted_at) as first_landed_at from valid_demand group by all),
     final as (select zone_id, settlement_date, max(_extracted_at) as final_landed_at from silver_demand group by all)
select zone_id, settlement_date, first_landed_at, final_landed_at,
       (epoch_us(final_landed_at) - epoch_us(cast(settlement_date + 1 as timestamp))) / 3600000000.0 as latency_hours
from first join final using (zone_id, settlement_date)
