-- search_site: the expected result, over the CTEs of graph.sql.
SELECT 'people' AS found_in, nconst AS id, primaryName AS caption FROM people WHERE contains(lower(primaryName), lower('vel'))
UNION ALL
SELECT 'movies', tconst, primaryTitle FROM movies WHERE contains(lower(primaryTitle), lower('of the'))
