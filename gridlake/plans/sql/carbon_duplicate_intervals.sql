select zone_id, strptime("from", '%Y-%m-%dT%H:%MZ') as from_ts, count(*) as n_rows,
       count(distinct intensity.actual) as n_distinct_actual,
       count(distinct intensity.forecast) as n_distinct_forecast
from carbon_records where intensity.actual is not null
group by all having count(*) >= 2
