-- name_search: the expected result, over the CTEs of graph.sql.
SELECT nconst, primaryName FROM people WHERE contains(lower(primaryName), lower('vel'))
