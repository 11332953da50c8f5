WITH
-- include: _staged.sql
SELECT * FROM items
