-- best_genre_page: the expected result, over the CTEs of graph.sql.
, cr AS (SELECT c.nconst, m.startYear, m.genres, CAST(round(m.averageRating * 10) AS BIGINT) AS u, c.tconst
  FROM credits c JOIN movies m ON c.tconst = m.tconst), pgr AS (SELECT p.primaryName AS person, g.genre, sum(g.u) / (10.0 * count(g.u)) AS avg_rating
  FROM (SELECT nconst, unnest(genres) AS genre, u FROM cr) g JOIN people p ON g.nconst = p.nconst
  WHERE p.primaryName IS NOT NULL AND g.u IS NOT NULL GROUP BY 1, 2),
best AS (SELECT person, genre AS most_popular_genre, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY avg_rating DESC, genre) AS rn FROM pgr) WHERE rn = 1)
SELECT *, true AS has_prev, 40 < (SELECT count(*) FROM best) AS has_next, (SELECT count(*) FROM best) AS total
FROM best ORDER BY person LIMIT 20 OFFSET 20
