with r as (
    select zone_id, strptime("from", '%Y-%m-%dT%H:%MZ') as from_ts, intensity.forecast as forecast_gco2_per_kwh,
           _extracted_at, target_date
    from carbon_records where intensity.forecast is not null
    qualify row_number() over (partition by zone_id, from_ts
                               order by _extracted_at desc, target_date desc, forecast_gco2_per_kwh desc) = 1
)
select zone_id, day, cast(rank as integer) as rank, from_ts, forecast_gco2_per_kwh from (
    select zone_id, cast(from_ts as date) as day, from_ts, forecast_gco2_per_kwh,
           row_number() over (partition by zone_id, cast(from_ts as date) order by forecast_gco2_per_kwh, from_ts) as rank
    from r
) where rank <= 3
