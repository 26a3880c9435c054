-- lookup_movies_by_title: the expected result, over the CTEs of graph.sql.
SELECT * FROM movies WHERE primaryTitle = (SELECT primaryTitle FROM movies WHERE primaryTitle IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, primaryTitle LIMIT 1)
