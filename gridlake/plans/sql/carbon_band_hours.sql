select zone_id, cast(from_ts as date) as day, "index", count(*) * 0.5 as hours
from silver_carbon group by all
