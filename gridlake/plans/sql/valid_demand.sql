-- Raw demand rows that pass typing and the 1-48 period filter, repeats kept.
select * from (
    select zone_id, target_date,
           try_cast(regexp_extract("SETTLEMENT_DATE", '^(\d{4}-\d{2}-\d{2})(T.*)?$', 1) as date) as settlement_date,
           case when regexp_full_match("SETTLEMENT_PERIOD", '[+-]?\d+')
                then try_cast("SETTLEMENT_PERIOD" as integer) end as settlement_period,
           cast("ND" as double) as nd, cast("TSD" as double) as tsd,
           cast("ENGLAND_WALES_DEMAND" as double) as england_wales_demand,
           cast("EMBEDDED_WIND_GENERATION" as double) as embedded_wind_generation,
           cast("EMBEDDED_WIND_CAPACITY" as double) as embedded_wind_capacity,
           cast("EMBEDDED_SOLAR_GENERATION" as double) as embedded_solar_generation,
           cast("EMBEDDED_SOLAR_CAPACITY" as double) as embedded_solar_capacity,
           cast("NON_BM_STOR" as bigint) as non_bm_stor,
           cast("PUMP_STORAGE_PUMPING" as bigint) as pump_storage_pumping,
           cast("SCOTTISH_TRANSFER" as bigint) as scottish_transfer,
           cast("IFA_FLOW" as bigint) as ifa_flow, cast("IFA2_FLOW" as bigint) as ifa2_flow,
           cast("BRITNED_FLOW" as bigint) as britned_flow, cast("MOYLE_FLOW" as bigint) as moyle_flow,
           cast("EAST_WEST_FLOW" as bigint) as east_west_flow, cast("NEMO_FLOW" as bigint) as nemo_flow,
           cast("NSL_FLOW" as bigint) as nsl_flow, cast("ELECLINK_FLOW" as bigint) as eleclink_flow,
           cast("VIKING_FLOW" as bigint) as viking_flow, cast("GREENLINK_FLOW" as bigint) as greenlink_flow,
           _extracted_at
    from demand_records
) where settlement_date is not null and settlement_period between 1 and 48
