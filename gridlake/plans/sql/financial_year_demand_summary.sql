select f.zone_id, d.financial_year, count(distinct f.settlement_date) as n_days, count(*) as n_periods,
       avg(f.nd) as avg_nd, max(f.nd) as peak_nd,
       arg_min(f.settlement_date, (-f.nd, f.settlement_date, f.settlement_period)) filter (where f.nd is not null) as peak_date,
       cast(arg_min(f.settlement_period, (-f.nd, f.settlement_date, f.settlement_period)) filter (where f.nd is not null) as integer) as peak_period
from fct_demand_halfhourly f join dim_date d using (date_key) group by all
