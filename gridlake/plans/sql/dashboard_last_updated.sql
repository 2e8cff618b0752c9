select max(_extracted_at) as last_updated from (
    select _extracted_at from silver_demand union all select _extracted_at from silver_carbon)
