-- The raw carbon zone as it is (every row already carries its load stamp).
select * from carbon_records
