-- DuckDB divides decimals as doubles, so exact percentages are worked out from whole units of 10^-8.
rates AS (SELECT *, (price::decimal(29, 8) * 100000000)::hugeint AS units FROM coin_rates)
