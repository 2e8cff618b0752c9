-- Silver carbon: readings with an actual, one per (zone, interval start);
-- newest stamp, then landing day, to, actual, forecast, index win (nulls lowest).
select zone_id, from_ts, to_ts, forecast_gco2_per_kwh, actual_gco2_per_kwh, "index", _extracted_at
from (
    select zone_id,
           strptime("from", '%Y-%m-%dT%H:%MZ') as from_ts,
           strptime("to", '%Y-%m-%dT%H:%MZ') as to_ts,
           intensity.forecast as forecast_gco2_per_kwh,
           intensity.actual as actual_gco2_per_kwh,
           intensity."index" as "index",
           _extracted_at, target_date
    from carbon_records where intensity.actual is not null
)
qualify row_number() over (
    partition by zone_id, from_ts
    order by _extracted_at desc, target_date desc, to_ts desc nulls last,
             actual_gco2_per_kwh desc nulls last, forecast_gco2_per_kwh desc nulls last,
             "index" desc nulls last) = 1
