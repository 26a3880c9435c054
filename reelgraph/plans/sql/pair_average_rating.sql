-- pair_average_rating: the expected result, over the CTEs of graph.sql.
, rp AS (SELECT p.*, CAST(round(m.averageRating * 10) AS BIGINT) AS u FROM pairs p JOIN movies m ON p.tconst = m.tconst)
SELECT sum(u) / (10.0 * count(u)) AS avg_rating FROM rp
WHERE nconst_a IN (SELECT nconst FROM people WHERE primaryName = (SELECT primaryName FROM people WHERE nconst = 'nm0000001'))
  AND nconst_b IN (SELECT nconst FROM people WHERE primaryName = (SELECT primaryName FROM people WHERE nconst = 'nm0000002'))
