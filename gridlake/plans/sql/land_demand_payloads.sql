-- Records of the latest non-empty good demand payload of each zone-day, stamped with its fetch time.
with p as (
    select fetch_id, zone_id, target_date, fetched_at, case when json_valid(body) then body else 'null' end as body
    from demand_payloads
), ok as (
    select * from p
    where json_type(body, '$.success') = 'BOOLEAN' and json_extract_string(body, '$.success') = 'true'
      and json_type(body, '$.result.records') = 'ARRAY'
), recs as (
    select fetch_id, zone_id, target_date, fetched_at, body,
           unnest(range(cast(json_array_length(body, '$.result.records') as bigint))) as i
    from ok
), latest as (
    select zone_id, target_date, arg_max(fetch_id, (fetched_at, fetch_id)) as fetch_id
    from ok where json_array_length(body, '$.result.records') > 0 group by all
)
select r.target_date, r.zone_id,
       json_extract_string(r.body, '$.result.records[' || i || '].SETTLEMENT_DATE') as "SETTLEMENT_DATE",
       json_extract_string(r.body, '$.result.records[' || i || '].SETTLEMENT_PERIOD') as "SETTLEMENT_PERIOD",
       json_extract_string(r.body, '$.result.records[' || i || '].ND') as "ND",
       json_extract_string(r.body, '$.result.records[' || i || '].TSD') as "TSD",
       json_extract_string(r.body, '$.result.records[' || i || '].ENGLAND_WALES_DEMAND') as "ENGLAND_WALES_DEMAND",
       json_extract_string(r.body, '$.result.records[' || i || '].EMBEDDED_WIND_GENERATION') as "EMBEDDED_WIND_GENERATION",
       json_extract_string(r.body, '$.result.records[' || i || '].EMBEDDED_WIND_CAPACITY') as "EMBEDDED_WIND_CAPACITY",
       json_extract_string(r.body, '$.result.records[' || i || '].EMBEDDED_SOLAR_GENERATION') as "EMBEDDED_SOLAR_GENERATION",
       json_extract_string(r.body, '$.result.records[' || i || '].EMBEDDED_SOLAR_CAPACITY') as "EMBEDDED_SOLAR_CAPACITY",
       json_extract_string(r.body, '$.result.records[' || i || '].NON_BM_STOR') as "NON_BM_STOR",
       json_extract_string(r.body, '$.result.records[' || i || '].PUMP_STORAGE_PUMPING') as "PUMP_STORAGE_PUMPING",
       json_extract_string(r.body, '$.result.records[' || i || '].SCOTTISH_TRANSFER') as "SCOTTISH_TRANSFER",
       json_extract_string(r.body, '$.result.records[' || i || '].IFA_FLOW') as "IFA_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].IFA2_FLOW') as "IFA2_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].BRITNED_FLOW') as "BRITNED_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].MOYLE_FLOW') as "MOYLE_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].EAST_WEST_FLOW') as "EAST_WEST_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].NEMO_FLOW') as "NEMO_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].NSL_FLOW') as "NSL_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].ELECLINK_FLOW') as "ELECLINK_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].VIKING_FLOW') as "VIKING_FLOW",
       json_extract_string(r.body, '$.result.records[' || i || '].GREENLINK_FLOW') as "GREENLINK_FLOW",
       r.fetched_at as _extracted_at
from recs r join latest l on r.fetch_id = l.fetch_id
