-- title_neighborhood: the expected result, over the CTEs of graph.sql.
SELECT m.primaryTitle AS seed, c.tconst, c.ordering, c.nconst, c.category
FROM credits c JOIN movies m ON c.tconst = m.tconst WHERE m.primaryTitle = (SELECT primaryTitle FROM movies WHERE primaryTitle IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, primaryTitle LIMIT 1)
ORDER BY c.tconst, c.ordering LIMIT 50
