select 'demand' as feed, fetch_id, zone_id, target_date, fetched_at,
       case when json_valid(body) and json_type(body, '$.success') = 'BOOLEAN' and json_extract_string(body, '$.success') = 'true'
                 and json_type(body, '$.result.records') = 'ARRAY'
            then case when json_array_length(body, '$.result.records') > 0 then 'ok' else 'empty' end
            else 'error' end as status,
       cast(case when json_valid(body) and json_type(body, '$.success') = 'BOOLEAN' and json_extract_string(body, '$.success') = 'true'
                      and json_type(body, '$.result.records') = 'ARRAY'
                 then json_array_length(body, '$.result.records') else 0 end as integer) as n_records
from (select fetch_id, zone_id, target_date, fetched_at, case when json_valid(body) then body else 'null' end as body from demand_payloads)
union all
select 'carbon', fetch_id, zone_id, target_date, fetched_at,
       case when json_valid(body) and json_type(body, '$.data') = 'ARRAY'
            then case when json_array_length(body, '$.data') > 0 then 'ok' else 'empty' end else 'error' end,
       cast(case when json_valid(body) and json_type(body, '$.data') = 'ARRAY' then json_array_length(body, '$.data') else 0 end as integer)
from (select fetch_id, zone_id, target_date, fetched_at, case when json_valid(body) then body else 'null' end as body from carbon_payloads)
