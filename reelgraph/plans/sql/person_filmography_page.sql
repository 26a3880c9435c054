-- person_filmography_page: the expected result, over the CTEs of graph.sql.
, placed AS (
  SELECT p.primaryName AS person, c.tconst, m.primaryTitle, m.startYear, c.category,
         row_number() OVER (PARTITION BY p.primaryName ORDER BY m.startYear ASC NULLS LAST, c.tconst, c.ordering, c.category) AS position,
         count(*) OVER (PARTITION BY p.primaryName) AS total
  FROM credits c JOIN people p ON c.nconst = p.nconst JOIN movies m ON c.tconst = m.tconst
  WHERE p.primaryName IS NOT NULL)
SELECT person, position, (position - 1) // 20 + 1 AS page, tconst, primaryTitle, startYear, category,
       position > 20 AS has_prev, ((position - 1) // 20 + 1) * 20 < total AS has_next
FROM placed
