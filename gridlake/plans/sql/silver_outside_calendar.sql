select * from silver_demand where settlement_date not in (select full_date from dim_date)
