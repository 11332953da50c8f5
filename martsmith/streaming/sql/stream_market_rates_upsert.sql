WITH
-- include: ../../plans/market/sql/_records.sql
SELECT * FROM newest_valid
