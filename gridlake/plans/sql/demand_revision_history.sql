-- Every version of a half-hour's demand figures: rows of one load stamp count as one (the row silver
-- would take), and a stamp with the same figures as the one before makes no version.
select zone_id, settlement_date, settlement_period,
       cast(row_number() over revisions as integer) as version,
       _extracted_at as valid_from, lead(_extracted_at) over revisions as valid_to,
       nd, tsd, england_wales_demand, embedded_wind_generation, embedded_wind_capacity,
       embedded_solar_generation, embedded_solar_capacity, non_bm_stor, pump_storage_pumping,
       scottish_transfer, ifa_flow, ifa2_flow, britned_flow, moyle_flow, east_west_flow, nemo_flow,
       nsl_flow, eleclink_flow, viking_flow, greenlink_flow
from (
    select *, to_json(v) as figures,
           lag(to_json(v)) over (partition by zone_id, settlement_date, settlement_period order by _extracted_at) as before
    from (
        select *, [nd, tsd, england_wales_demand, embedded_wind_generation, embedded_wind_capacity,
                   embedded_solar_generation, embedded_solar_capacity, non_bm_stor, pump_storage_pumping,
                   scottish_transfer, ifa_flow, ifa2_flow, britned_flow, moyle_flow, east_west_flow, nemo_flow,
                   nsl_flow, eleclink_flow, viking_flow, greenlink_flow] as v
        from valid_demand
        qualify row_number() over (
            partition by zone_id, settlement_date, settlement_period, _extracted_at
            order by target_date desc, [coalesce(x, -1e300) for x in v] desc) = 1
    )
)
where before is distinct from figures
window revisions as (partition by zone_id, settlement_date, settlement_period order by _extracted_at)
