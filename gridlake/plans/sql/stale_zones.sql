with d as (select zone_id, max(_extracted_at) as m from silver_demand group by all),
     c as (select zone_id, max(_extracted_at) as m from silver_carbon group by all),
     z as (
        select g.zone_id, g.zone_code, regexp_replace(g.zone_name, '^\s+|\s+$', '', 'g') as zone_name,
               greatest(d.m, c.m) as last_updated
        from grid_zones g left join d using (zone_id) left join c using (zone_id)
        where g.retired_on is null or g.retired_on > date '2024-04-16'
     )
select * from z where last_updated is null or last_updated < timestamptz '2024-04-14 00:00:00+00'
