-- filmography: the expected result, over the CTEs of graph.sql.
SELECT c.nconst, p.primaryName, c.category, c.ordering, c.tconst, m.primaryTitle, m.startYear, m.averageRating
FROM credits c JOIN people p ON c.nconst = p.nconst JOIN movies m ON c.tconst = m.tconst
