-- shared_names: the expected result, over the CTEs of graph.sql.
SELECT primaryName, count(DISTINCT nconst) AS people FROM people WHERE primaryName IS NOT NULL GROUP BY 1 HAVING count(DISTINCT nconst) > 1
