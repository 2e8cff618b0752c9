select intensity."index" as "index", count(*) as n_rows from carbon_records
where intensity."index" is not null
  and intensity."index" not in ('very low', 'low', 'moderate', 'high', 'very high')
group by all
