with p as (
    select distinct zone_id,
           try_cast(regexp_extract("SETTLEMENT_DATE", '^(\d{4}-\d{2}-\d{2})(T.*)?$', 1) as date) as settlement_date,
           case when regexp_full_match("SETTLEMENT_PERIOD", '[+-]?\d+') then try_cast("SETTLEMENT_PERIOD" as integer) end as settlement_period
    from demand_records
), d as (
    select *, cast((epoch(timezone('Europe/London', cast(settlement_date + 1 as timestamp)))
                  - epoch(timezone('Europe/London', cast(settlement_date as timestamp)))) / 1800 as integer) as expected_periods
    from p where settlement_date is not null and settlement_period is not null
)
select zone_id, settlement_date, expected_periods,
       cast(count(*) filter (where settlement_period between 1 and expected_periods) as integer) as present_periods,
       expected_periods - cast(count(*) filter (where settlement_period between 1 and expected_periods) as integer) as missing_periods,
       cast(count(*) filter (where settlement_period > 48) as integer) as dropped_by_filter
from d group by zone_id, settlement_date, expected_periods
