-- Runs of missing half-hour starts between consecutive silver readings of a zone.
with p as (
    select zone_id, from_ts, lead(from_ts) over (partition by zone_id order by from_ts) as nxt from silver_carbon
)
select zone_id, from_ts + interval 30 minute as gap_start, nxt - interval 30 minute as gap_end,
       cast(epoch(nxt - from_ts) / 1800 - 1 as bigint) as n_missing
from p where nxt is not null and nxt - from_ts > interval 30 minute
