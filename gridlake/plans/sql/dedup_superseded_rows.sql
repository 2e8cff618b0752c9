-- Valid rows other than their key's winner (copies of the winner beyond the first included).
with ranked as (
    select *, row_number() over (
        partition by zone_id, settlement_date, settlement_period
        order by _extracted_at desc, target_date desc,
                 nd desc nulls last, tsd desc nulls last, england_wales_demand desc nulls last,
                 embedded_wind_generation desc nulls last, embedded_wind_capacity desc nulls last,
                 embedded_solar_generation desc nulls last, embedded_solar_capacity desc nulls last,
                 non_bm_stor desc nulls last, pump_storage_pumping desc nulls last,
                 scottish_transfer desc nulls last, ifa_flow desc nulls last, ifa2_flow desc nulls last,
                 britned_flow desc nulls last, moyle_flow desc nulls last, east_west_flow desc nulls last,
                 nemo_flow desc nulls last, nsl_flow desc nulls last, eleclink_flow desc nulls last,
                 viking_flow desc nulls last, greenlink_flow desc nulls last) as rn
    from valid_demand
)
select l.zone_id, l.settlement_date, l.settlement_period, l.target_date, l._extracted_at, l.nd,
       w._extracted_at as winner_extracted_at, w.nd as winner_nd
from ranked l join ranked w using (zone_id, settlement_date, settlement_period)
where l.rn > 1 and w.rn = 1
