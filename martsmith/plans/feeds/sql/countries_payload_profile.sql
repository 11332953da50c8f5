WITH
-- include: _profile.sql
SELECT * EXCLUDE (feed) FROM profile WHERE feed = 'countries'
