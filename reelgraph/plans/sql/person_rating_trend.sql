-- person_rating_trend: the expected result, over the CTEs of graph.sql.
, cr AS (SELECT c.nconst, m.startYear, m.genres, CAST(round(m.averageRating * 10) AS BIGINT) AS u, c.tconst
  FROM credits c JOIN movies m ON c.tconst = m.tconst), trend AS (SELECT p.primaryName AS person, cr.startYear AS year,
  CASE WHEN count(u) > 0 THEN sum(u) / (10.0 * count(u)) END AS avg_rating
  FROM cr JOIN people p ON cr.nconst = p.nconst WHERE p.primaryName IS NOT NULL GROUP BY 1, 2)
SELECT year, avg_rating FROM trend WHERE person = (SELECT primaryName FROM people WHERE nconst = 'nm0000002') ORDER BY year NULLS LAST
