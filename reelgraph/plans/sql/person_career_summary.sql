-- person_career_summary: the expected result, over the CTEs of graph.sql.
, cr AS (SELECT c.nconst, m.startYear, m.genres, CAST(round(m.averageRating * 10) AS BIGINT) AS u, c.tconst
  FROM credits c JOIN movies m ON c.tconst = m.tconst)
SELECT cr.nconst, p.primaryName, count(*) AS credits, count(DISTINCT cr.tconst) AS movies,
  min(startYear) AS first_year, max(startYear) AS last_year,
  CASE WHEN count(u) > 0 THEN sum(u) / (10.0 * count(u)) END AS mean_rating
FROM cr JOIN people p ON cr.nconst = p.nconst GROUP BY 1, 2
