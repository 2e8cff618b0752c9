with p as (
    select distinct zone_id,
           try_cast(regexp_extract("SETTLEMENT_DATE", '^(\d{4}-\d{2}-\d{2})(T.*)?$', 1) as date) as settlement_date,
           case when regexp_full_match("SETTLEMENT_PERIOD", '[+-]?\d+') then try_cast("SETTLEMENT_PERIOD" as integer) end as settlement_period
    from demand_records
), days as (
    select distinct zone_id, settlement_date,
           cast((epoch(timezone('Europe/London', cast(settlement_date + 1 as timestamp)))
               - epoch(timezone('Europe/London', cast(settlement_date as timestamp)))) / 1800 as integer) as expected_periods
    from p where settlement_date is not null and settlement_period is not null
)
select d.zone_id, d.settlement_date, cast(g.settlement_period as integer) as settlement_period
from days d, (select unnest(range(1, 51)) as settlement_period) g
where g.settlement_period <= d.expected_periods
  and not exists (select 1 from p where p.zone_id = d.zone_id and p.settlement_date = d.settlement_date
                  and p.settlement_period = g.settlement_period)
