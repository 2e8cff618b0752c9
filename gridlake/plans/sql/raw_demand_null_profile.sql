-- Row count and null count of every raw demand column.
with c as (
    select count(*) as n_rows,
           count(*) filter (where "target_date" is null) as "target_date",
           count(*) filter (where "zone_id" is null) as "zone_id",
           count(*) filter (where "SETTLEMENT_DATE" is null) as "SETTLEMENT_DATE",
           count(*) filter (where "SETTLEMENT_PERIOD" is null) as "SETTLEMENT_PERIOD",
           count(*) filter (where "ND" is null) as "ND",
           count(*) filter (where "TSD" is null) as "TSD",
           count(*) filter (where "ENGLAND_WALES_DEMAND" is null) as "ENGLAND_WALES_DEMAND",
           count(*) filter (where "EMBEDDED_WIND_GENERATION" is null) as "EMBEDDED_WIND_GENERATION",
           count(*) filter (where "EMBEDDED_WIND_CAPACITY" is null) as "EMBEDDED_WIND_CAPACITY",
           count(*) filter (where "EMBEDDED_SOLAR_GENERATION" is null) as "EMBEDDED_SOLAR_GENERATION",
           count(*) filter (where "EMBEDDED_SOLAR_CAPACITY" is null) as "EMBEDDED_SOLAR_CAPACITY",
           count(*) filter (where "NON_BM_STOR" is null) as "NON_BM_STOR",
           count(*) filter (where "PUMP_STORAGE_PUMPING" is null) as "PUMP_STORAGE_PUMPING",
           count(*) filter (where "SCOTTISH_TRANSFER" is null) as "SCOTTISH_TRANSFER",
           count(*) filter (where "IFA_FLOW" is null) as "IFA_FLOW",
           count(*) filter (where "IFA2_FLOW" is null) as "IFA2_FLOW",
           count(*) filter (where "BRITNED_FLOW" is null) as "BRITNED_FLOW",
           count(*) filter (where "MOYLE_FLOW" is null) as "MOYLE_FLOW",
           count(*) filter (where "EAST_WEST_FLOW" is null) as "EAST_WEST_FLOW",
           count(*) filter (where "NEMO_FLOW" is null) as "NEMO_FLOW",
           count(*) filter (where "NSL_FLOW" is null) as "NSL_FLOW",
           count(*) filter (where "ELECLINK_FLOW" is null) as "ELECLINK_FLOW",
           count(*) filter (where "VIKING_FLOW" is null) as "VIKING_FLOW",
           count(*) filter (where "GREENLINK_FLOW" is null) as "GREENLINK_FLOW",
           count(*) filter (where "_extracted_at" is null) as "_extracted_at"
    from demand_records
)
select 'target_date' as column_name, n_rows, "target_date" as n_null from c
union all
select 'zone_id' as column_name, n_rows, "zone_id" as n_null from c
union all
select 'SETTLEMENT_DATE' as column_name, n_rows, "SETTLEMENT_DATE" as n_null from c
union all
select 'SETTLEMENT_PERIOD' as column_name, n_rows, "SETTLEMENT_PERIOD" as n_null from c
union all
select 'ND' as column_name, n_rows, "ND" as n_null from c
union all
select 'TSD' as column_name, n_rows, "TSD" as n_null from c
union all
select 'ENGLAND_WALES_DEMAND' as column_name, n_rows, "ENGLAND_WALES_DEMAND" as n_null from c
union all
select 'EMBEDDED_WIND_GENERATION' as column_name, n_rows, "EMBEDDED_WIND_GENERATION" as n_null from c
union all
select 'EMBEDDED_WIND_CAPACITY' as column_name, n_rows, "EMBEDDED_WIND_CAPACITY" as n_null from c
union all
select 'EMBEDDED_SOLAR_GENERATION' as column_name, n_rows, "EMBEDDED_SOLAR_GENERATION" as n_null from c
union all
select 'EMBEDDED_SOLAR_CAPACITY' as column_name, n_rows, "EMBEDDED_SOLAR_CAPACITY" as n_null from c
union all
select 'NON_BM_STOR' as column_name, n_rows, "NON_BM_STOR" as n_null from c
union all
select 'PUMP_STORAGE_PUMPING' as column_name, n_rows, "PUMP_STORAGE_PUMPING" as n_null from c
union all
select 'SCOTTISH_TRANSFER' as column_name, n_rows, "SCOTTISH_TRANSFER" as n_null from c
union all
select 'IFA_FLOW' as column_name, n_rows, "IFA_FLOW" as n_null from c
union all
select 'IFA2_FLOW' as column_name, n_rows, "IFA2_FLOW" as n_null from c
union all
select 'BRITNED_FLOW' as column_name, n_rows, "BRITNED_FLOW" as n_null from c
union all
select 'MOYLE_FLOW' as column_name, n_rows, "MOYLE_FLOW" as n_null from c
union all
select 'EAST_WEST_FLOW' as column_name, n_rows, "EAST_WEST_FLOW" as n_null from c
union all
select 'NEMO_FLOW' as column_name, n_rows, "NEMO_FLOW" as n_null from c
union all
select 'NSL_FLOW' as column_name, n_rows, "NSL_FLOW" as n_null from c
union all
select 'ELECLINK_FLOW' as column_name, n_rows, "ELECLINK_FLOW" as n_null from c
union all
select 'VIKING_FLOW' as column_name, n_rows, "VIKING_FLOW" as n_null from c
union all
select 'GREENLINK_FLOW' as column_name, n_rows, "GREENLINK_FLOW" as n_null from c
union all
select '_extracted_at' as column_name, n_rows, "_extracted_at" as n_null from c
