-- Every declared quality rule over silver and gold: failures and whether the rule passed.
select model, "check", "column", cast(failures as bigint) as failures, failures = 0 as passed from (
select 'silver_demand' as model, 'not_null' as "check", 'zone_id' as "column", count(*) filter (where "zone_id" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'settlement_date' as "column", count(*) filter (where "settlement_date" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'settlement_period' as "column", count(*) filter (where "settlement_period" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'nd' as "column", count(*) filter (where "nd" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'tsd' as "column", count(*) filter (where "tsd" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'england_wales_demand' as "column", count(*) filter (where "england_wales_demand" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'embedded_wind_generation' as "column", count(*) filter (where "embedded_wind_generation" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'embedded_wind_capacity' as "column", count(*) filter (where "embedded_wind_capacity" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'embedded_solar_generation' as "column", count(*) filter (where "embedded_solar_generation" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'embedded_solar_capacity' as "column", count(*) filter (where "embedded_solar_capacity" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'non_bm_stor' as "column", count(*) filter (where "non_bm_stor" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'pump_storage_pumping' as "column", count(*) filter (where "pump_storage_pumping" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'scottish_transfer' as "column", count(*) filter (where "scottish_transfer" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'ifa_flow' as "column", count(*) filter (where "ifa_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'ifa2_flow' as "column", count(*) filter (where "ifa2_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'britned_flow' as "column", count(*) filter (where "britned_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'moyle_flow' as "column", count(*) filter (where "moyle_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'east_west_flow' as "column", count(*) filter (where "east_west_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'nemo_flow' as "column", count(*) filter (where "nemo_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'nsl_flow' as "column", count(*) filter (where "nsl_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'eleclink_flow' as "column", count(*) filter (where "eleclink_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'viking_flow' as "column", count(*) filter (where "viking_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", 'greenlink_flow' as "column", count(*) filter (where "greenlink_flow" is null) as failures from silver_demand
union all
select 'silver_demand' as model, 'not_null' as "check", '_extracted_at' as "column", count(*) filter (where "_extracted_at" is null) as failures from silver_demand
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", 'zone_id' as "column", count(*) filter (where "zone_id" is null) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", 'from_ts' as "column", count(*) filter (where "from_ts" is null) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", 'to_ts' as "column", count(*) filter (where "to_ts" is null) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", 'forecast_gco2_per_kwh' as "column", count(*) filter (where "forecast_gco2_per_kwh" is null) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", 'actual_gco2_per_kwh' as "column", count(*) filter (where "actual_gco2_per_kwh" is null) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", 'index' as "column", count(*) filter (where "index" is null) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'not_null' as "check", '_extracted_at' as "column", count(*) filter (where "_extracted_at" is null) as failures from silver_carbon
union all
select 'dim_date' as model, 'not_null' as "check", 'date_key' as "column", count(*) filter (where "date_key" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'full_date' as "column", count(*) filter (where "full_date" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'year' as "column", count(*) filter (where "year" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'month' as "column", count(*) filter (where "month" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'month_name' as "column", count(*) filter (where "month_name" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'quarter' as "column", count(*) filter (where "quarter" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'day_of_week' as "column", count(*) filter (where "day_of_week" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'day_name' as "column", count(*) filter (where "day_name" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'is_weekend' as "column", count(*) filter (where "is_weekend" is null) as failures from dim_date
union all
select 'dim_date' as model, 'not_null' as "check", 'financial_year' as "column", count(*) filter (where "financial_year" is null) as failures from dim_date
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'date_key' as "column", count(*) filter (where "date_key" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'zone_id' as "column", count(*) filter (where "zone_id" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'settlement_date' as "column", count(*) filter (where "settlement_date" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'settlement_period' as "column", count(*) filter (where "settlement_period" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'nd' as "column", count(*) filter (where "nd" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'tsd' as "column", count(*) filter (where "tsd" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'england_wales_demand' as "column", count(*) filter (where "england_wales_demand" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'embedded_wind_generation' as "column", count(*) filter (where "embedded_wind_generation" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'embedded_wind_capacity' as "column", count(*) filter (where "embedded_wind_capacity" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'embedded_solar_generation' as "column", count(*) filter (where "embedded_solar_generation" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'embedded_solar_capacity' as "column", count(*) filter (where "embedded_solar_capacity" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'non_bm_stor' as "column", count(*) filter (where "non_bm_stor" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'pump_storage_pumping' as "column", count(*) filter (where "pump_storage_pumping" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'scottish_transfer' as "column", count(*) filter (where "scottish_transfer" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'ifa_flow' as "column", count(*) filter (where "ifa_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'ifa2_flow' as "column", count(*) filter (where "ifa2_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'britned_flow' as "column", count(*) filter (where "britned_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'moyle_flow' as "column", count(*) filter (where "moyle_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'east_west_flow' as "column", count(*) filter (where "east_west_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'nemo_flow' as "column", count(*) filter (where "nemo_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'nsl_flow' as "column", count(*) filter (where "nsl_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'eleclink_flow' as "column", count(*) filter (where "eleclink_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'viking_flow' as "column", count(*) filter (where "viking_flow" is null) as failures from fct_demand_halfhourly
union all
select 'fct_demand_halfhourly' as model, 'not_null' as "check", 'greenlink_flow' as "column", count(*) filter (where "greenlink_flow" is null) as failures from fct_demand_halfhourly
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'zone_id' as "column", count(*) filter (where "zone_id" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'date_key' as "column", count(*) filter (where "date_key" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'full_date' as "column", count(*) filter (where "full_date" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'avg_forecast_gco2_per_kwh' as "column", count(*) filter (where "avg_forecast_gco2_per_kwh" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'min_forecast_gco2_per_kwh' as "column", count(*) filter (where "min_forecast_gco2_per_kwh" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'max_forecast_gco2_per_kwh' as "column", count(*) filter (where "max_forecast_gco2_per_kwh" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'avg_actual_gco2_per_kwh' as "column", count(*) filter (where "avg_actual_gco2_per_kwh" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'min_actual_gco2_per_kwh' as "column", count(*) filter (where "min_actual_gco2_per_kwh" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'max_actual_gco2_per_kwh' as "column", count(*) filter (where "max_actual_gco2_per_kwh" is null) as failures from agg_daily_carbon
union all
select 'agg_daily_carbon' as model, 'not_null' as "check", 'carbon_index' as "column", count(*) filter (where "carbon_index" is null) as failures from agg_daily_carbon
union all
select 'silver_demand' as model, 'accepted_values' as "check", 'settlement_period' as "column", count(distinct "settlement_period") filter (where "settlement_period" is not null and "settlement_period" not in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46, 47, 48)) as failures from silver_demand
union all
select 'silver_demand' as model, 'unique_combination' as "check", 'zone_id,settlement_date,settlement_period' as "column", (select count(*) from (select "zone_id", "settlement_date", "settlement_period" from silver_demand group by "zone_id", "settlement_date", "settlement_period" having count(*) > 1)) as failures
union all
select 'silver_carbon_intensity' as model, 'accepted_values' as "check", 'index' as "column", count(distinct "index") filter (where "index" is not null and "index" not in ('very low', 'low', 'moderate', 'high', 'very high')) as failures from silver_carbon
union all
select 'silver_carbon_intensity' as model, 'unique_combination' as "check", 'zone_id,from_ts' as "column", (select count(*) from (select "zone_id", "from_ts" from silver_carbon group by "zone_id", "from_ts" having count(*) > 1)) as failures
union all
select 'dim_date' as model, 'unique' as "check", 'date_key' as "column", (select count(*) from (select "date_key" from dim_date where "date_key" is not null group by "date_key" having count(*) > 1)) as failures
union all
select 'dim_date' as model, 'unique' as "check", 'full_date' as "column", (select count(*) from (select "full_date" from dim_date where "full_date" is not null group by "full_date" having count(*) > 1)) as failures
union all
select 'dim_date' as model, 'accepted_values' as "check", 'month' as "column", count(distinct "month") filter (where "month" is not null and "month" not in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)) as failures from dim_date
union all
select 'dim_date' as model, 'accepted_values' as "check", 'quarter' as "column", count(distinct "quarter") filter (where "quarter" is not null and "quarter" not in (1, 2, 3, 4)) as failures from dim_date
union all
select 'dim_date' as model, 'accepted_values' as "check", 'day_of_week' as "column", count(distinct "day_of_week") filter (where "day_of_week" is not null and "day_of_week" not in (1, 2, 3, 4, 5, 6, 7)) as failures from dim_date
union all
select 'fct_demand_halfhourly' as model, 'relationships' as "check", 'date_key' as "column", (select count(*) from fct_demand_halfhourly where "date_key" is not null and "date_key" not in (select "date_key" from dim_date)) as failures
union all
select 'agg_daily_carbon' as model, 'unique_combination' as "check", 'zone_id,date_key' as "column", (select count(*) from (select "zone_id", "date_key" from agg_daily_carbon group by "zone_id", "date_key" having count(*) > 1)) as failures
union all
select 'agg_daily_carbon' as model, 'unique_combination' as "check", 'zone_id,full_date' as "column", (select count(*) from (select "zone_id", "full_date" from agg_daily_carbon group by "zone_id", "full_date" having count(*) > 1)) as failures
)
