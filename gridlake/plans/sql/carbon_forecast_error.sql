select zone_id, cast(from_ts as date) as day, count(*) as n_readings,
       avg(abs(actual_gco2_per_kwh - forecast_gco2_per_kwh)) as mae,
       avg(actual_gco2_per_kwh - forecast_gco2_per_kwh) as bias
from silver_carbon where actual_gco2_per_kwh is not null and forecast_gco2_per_kwh is not null
group by all
