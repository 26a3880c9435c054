-- export_dumps_csv: the expected result, over the CTEs of graph.sql.
SELECT 'title_basics' AS dump, count(*) AS rows_written FROM title_basics
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'title_principals', count(*) FROM title_principals
UNION ALL SELECT 'name_basics', count(*) FROM name_basics
