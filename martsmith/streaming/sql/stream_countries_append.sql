WITH
-- include: ../../plans/countries/sql/_records.sql
SELECT response_id, record_no, fetched_at::date AS load_date, name, cca2, cca3, region, subregion, population
FROM records
