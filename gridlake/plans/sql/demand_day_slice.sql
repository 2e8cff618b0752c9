with req as (
    select request_id, zone_id, coalesce(target_date, cast(timezone('UTC', requested_at) as date) - 1) as request_day
    from extract_requests where feed = 'demand'
)
select q.request_id, q.request_day, r.*
from req q join demand_records r
  on r.zone_id = q.zone_id
 and try_cast(regexp_extract(r."SETTLEMENT_DATE", '^(\d{4}-\d{2}-\d{2})(T.*)?$', 1) as date) = q.request_day
where year(q.request_day) between 2001 and 2026
