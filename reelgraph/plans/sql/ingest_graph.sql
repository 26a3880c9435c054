-- ingest_graph: the expected result, over the CTEs of graph.sql.
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'credits', count(*) FROM credits
