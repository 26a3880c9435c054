-- invalid_title_numbers: the expected result, over the CTEs of graph.sql.
SELECT * FROM (
  SELECT tconst, 'startYear' AS column_name, startYear AS raw_value FROM title_basics
  UNION ALL SELECT tconst, 'runtimeMinutes', runtimeMinutes FROM title_basics)
WHERE raw_value <> '\N' AND NOT regexp_matches(raw_value, '^\s*[+-]?[0-9]+\s*$')
