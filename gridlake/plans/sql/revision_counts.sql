with per_key as (
    select zone_id, settlement_date, settlement_period, count(*) as n,
           count(distinct nd) as n_nd, max(nd) - min(nd) as change
    from valid_demand group by all
), per_day as (
    select zone_id, settlement_date, sum(n) as n_rows, count(*) as n_keys,
           count(*) filter (where n_nd >= 2) as n_revised_keys,
           coalesce(max(change), 0.0) as max_nd_change
    from per_key group by all
), landings as (
    select zone_id, settlement_date, count(distinct _extracted_at) as n_landings from valid_demand group by all
)
select zone_id, settlement_date, cast(n_rows as bigint) as n_rows, n_keys, n_landings, n_revised_keys, max_nd_change
from per_day join landings using (zone_id, settlement_date)
