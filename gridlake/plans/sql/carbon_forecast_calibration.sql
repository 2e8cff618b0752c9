with m as (
    select zone_id, count(*) as n, var_pop(forecast_gco2_per_kwh) as vx, var_pop(actual_gco2_per_kwh) as vy,
           covar_pop(forecast_gco2_per_kwh, actual_gco2_per_kwh) as cxy,
           avg(forecast_gco2_per_kwh) as mx, avg(actual_gco2_per_kwh) as my
    from silver_carbon where forecast_gco2_per_kwh is not null and actual_gco2_per_kwh is not null group by all
)
select zone_id, n,
       case when n >= 2 and vx > 0 then cxy / vx end as slope,
       case when n >= 2 and vx > 0 then my - cxy / vx * mx end as intercept,
       case when n >= 2 and vx > 0 and vy > 0 then cxy * cxy / (vx * vy) end as r2
from m
