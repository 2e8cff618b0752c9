with d as (select zone_id, max(_extracted_at) as demand_loaded_at, max(settlement_date) as last_settlement_date from silver_demand group by all),
     c as (select zone_id, max(_extracted_at) as carbon_loaded_at, max(from_ts) as last_interval from silver_carbon group by all)
select coalesce(d.zone_id, c.zone_id) as zone_id, demand_loaded_at, carbon_loaded_at,
       greatest(demand_loaded_at, carbon_loaded_at) as last_updated, last_settlement_date, last_interval
from d full outer join c on d.zone_id = c.zone_id
