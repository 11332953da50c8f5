WITH
-- include: _records.sql
SELECT cca3, name, cca2, region, subregion, population, first_seen, fetched_at AS last_seen FROM latest
