WITH
-- include: _records.sql
SELECT (2 - grouping(region) - grouping(subregion))::int AS level, region, subregion, count(*) AS country_count,
       sum(population)::bigint AS population,
       sum(population) / nullif((SELECT sum(population) FROM latest), 0) AS world_share
FROM latest
GROUP BY ROLLUP (region, subregion)
