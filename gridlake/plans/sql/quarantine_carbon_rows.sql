-- Readings of both carbon tables that silver cannot take, with the first reason that applies.
select * from (
    select *,
           case when intensity is null or intensity.actual is null then 'missing_actual'
                when "from" is null or not regexp_full_match("from", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z')
                     or try_strptime("from", '%Y-%m-%dT%H:%MZ') is null then 'bad_from'
                when "to" is null or not regexp_full_match("to", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z')
                     or try_strptime("to", '%Y-%m-%dT%H:%MZ') is null then 'bad_to'
           end as reason
    from (select * from carbon_records union all by name select * from carbon_backlog)
) where reason is not null
