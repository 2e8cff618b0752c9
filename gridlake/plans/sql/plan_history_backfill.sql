-- Runs of days since a zone opened that a feed's raw table lacks, up to 2024-04-15, cut at each year's end.
with wanted as (
    select feed, zone_id, cast(unnest(generate_series(
        greatest(opened_on, date '2001-01-01'), least(date '2024-04-15', coalesce(retired_on - 1, date '2024-04-15')), interval 1 day)) as date) as day
    from grid_zones, (values ('demand'), ('carbon')) f(feed)
),
missing as (
    select * from wanted w
    where not exists (select 1 from demand_records r where w.feed = 'demand' and r.zone_id = w.zone_id and r.target_date = w.day)
      and not exists (select 1 from carbon_records r where w.feed = 'carbon' and r.zone_id = w.zone_id and r.target_date = w.day)
),
runs as (
    select *, day - cast(row_number() over (partition by feed, zone_id, year(day) order by day) as integer) as run from missing
)
select feed, zone_id, min(day) as first_day, max(day) as last_day, count(*) as n_days
from runs group by feed, zone_id, year(day), run
