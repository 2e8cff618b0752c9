with k as (
    select zone_id, strptime("from", '%Y-%m-%dT%H:%MZ') as from_ts,
           min(_extracted_at) as first_landed_at,
           min(_extracted_at) filter (where intensity.actual is not null) as actual_landed_at
    from carbon_records group by all
)
select *, cast(floor(epoch_us(actual_landed_at - first_landed_at) / 60000000) as bigint) as delay_minutes
from k where actual_landed_at > first_landed_at
