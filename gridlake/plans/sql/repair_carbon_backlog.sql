-- Silver carbon over both carbon tables, with interval bounds read however they are written and a
-- missing bound taken from the other.
with both_tables as (
    select row_number() over () as n, * from (select * from carbon_records union all by name select * from carbon_backlog)
    where intensity.actual is not null
),
parts as (
    select n, side, regexp_extract(text,
        '^\s*(\d{4})-(\d\d?)-(\d\d?)[T ](\d\d?):(\d\d?)(?::(\d\d?))?(?:Z|([+-]\d\d?):(\d\d))\s*$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'oh', 'om']) as p
    from (select n, 'from' as side, "from" as text from both_tables union all select n, 'to', "to" from both_tables)
    where regexp_matches(text, '^\s*(\d{4})-(\d\d?)-(\d\d?)[T ](\d\d?):(\d\d?)(?::(\d\d?))?(?:Z|([+-]\d\d?):(\d\d))\s*$')
),
instants as (
    select n, side,
           try_strptime(concat_ws('-', p.y, p.mo, p.d, p.h, p.mi, coalesce(nullif(p.s, ''), '0')), '%Y-%m-%d-%H-%M-%S')
           - to_minutes(case when p.oh = '' then 0 else try_cast(p.oh as integer) * 60
                        + try_cast(p.om as integer) * case when p.oh like '-%' then -1 else 1 end end) as at
    from parts
),
read as (
    select b.*, coalesce(f.at, t.at - interval 30 minute) as from_ts, coalesce(t.at, f.at + interval 30 minute) as to_ts
    from both_tables b
    left join instants f on f.n = b.n and f.side = 'from'
    left join instants t on t.n = b.n and t.side = 'to'
)
select zone_id, from_ts, to_ts, intensity.forecast as forecast_gco2_per_kwh, intensity.actual as actual_gco2_per_kwh,
       intensity."index" as "index", _extracted_at
from read where to_ts = from_ts + interval 30 minute
qualify row_number() over (
    partition by zone_id, from_ts
    order by _extracted_at desc, target_date desc, to_ts desc nulls last, intensity.actual desc nulls last,
             intensity.forecast desc nulls last, intensity."index" desc nulls last) = 1
