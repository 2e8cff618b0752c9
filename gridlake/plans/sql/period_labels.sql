select distinct p as settlement_period,
       lpad(cast((p - 1) // 2 as varchar), 2, '0') || ':' || case when p % 2 = 0 then '30' else '00' end as label
from (select case when regexp_full_match("SETTLEMENT_PERIOD", '[+-]?\d+')
                  then try_cast("SETTLEMENT_PERIOD" as integer) end as p from demand_records)
where p > 0
