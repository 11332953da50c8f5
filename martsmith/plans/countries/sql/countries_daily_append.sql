WITH
-- include: _records.sql
SELECT name, cca2, cca3, region, subregion, population FROM records
