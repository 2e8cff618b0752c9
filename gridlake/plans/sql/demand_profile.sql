select f.zone_id, f.settlement_date, f.settlement_period, f.nd,
       lpad(cast((f.settlement_period - 1) // 2 as varchar), 2, '0') || ':'
         || case when f.settlement_period % 2 = 0 then '30' else '00' end as time
from fct_demand_halfhourly f
where f.settlement_date = (select max(settlement_date) from fct_demand_halfhourly g where g.zone_id = f.zone_id)
