-- Daily carbon rollup per zone and UTC day; the modal band breaks ties by the lowest text.
with readings as (
    select c.*, d.date_key, d.full_date
    from silver_carbon c join dim_date d on cast(c.from_ts as date) = d.full_date
), band as (
    select zone_id, date_key, "index", count(*) as n from readings where "index" is not null
    group by all
), modal as (
    select zone_id, date_key, "index" as carbon_index from band
    qualify row_number() over (partition by zone_id, date_key order by n desc, "index" asc) = 1
)
select r.zone_id, r.date_key, r.full_date,
       avg(forecast_gco2_per_kwh) as avg_forecast_gco2_per_kwh,
       min(forecast_gco2_per_kwh) as min_forecast_gco2_per_kwh,
       max(forecast_gco2_per_kwh) as max_forecast_gco2_per_kwh,
       avg(actual_gco2_per_kwh) as avg_actual_gco2_per_kwh,
       min(actual_gco2_per_kwh) as min_actual_gco2_per_kwh,
       max(actual_gco2_per_kwh) as max_actual_gco2_per_kwh,
       any_value(m.carbon_index) as carbon_index
from readings r left join modal m using (zone_id, date_key)
group by r.zone_id, r.date_key, r.full_date
