-- Silver demand: typed, valid, one row per (zone, date, period); newest stamp,
-- then landing day, then measures in column order (nulls lowest) win.
select zone_id, settlement_date, settlement_period, nd, tsd, england_wales_demand,
       embedded_wind_generation, embedded_wind_capacity, embedded_solar_generation,
       embedded_solar_capacity, non_bm_stor, pump_storage_pumping, scottish_transfer,
       ifa_flow, ifa2_flow, britned_flow, moyle_flow, east_west_flow, nemo_flow,
       nsl_flow, eleclink_flow, viking_flow, greenlink_flow, _extracted_at
from (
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
) where rn = 1
