-- title_search: the expected result, over the CTEs of graph.sql.
SELECT tconst, primaryTitle, startYear FROM movies WHERE contains(lower(primaryTitle), lower('of the'))
