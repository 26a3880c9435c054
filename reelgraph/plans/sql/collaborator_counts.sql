-- collaborator_counts: the expected result, over the CTEs of graph.sql.
, links AS (SELECT DISTINCT a.nconst AS a, b.nconst AS b FROM credits a JOIN credits b ON a.tconst = b.tconst AND a.nconst <> b.nconst)
SELECT p.nconst, p.primaryName, CAST(count(l.b) AS BIGINT) AS collaborators FROM people p LEFT JOIN links l ON p.nconst = l.a GROUP BY 1, 2
