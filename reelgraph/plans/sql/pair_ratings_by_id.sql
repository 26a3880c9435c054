-- pair_ratings_by_id: the expected result, over the CTEs of graph.sql.
, rp AS (SELECT p.*, CAST(round(m.averageRating * 10) AS BIGINT) AS u FROM pairs p JOIN movies m ON p.tconst = m.tconst), byid AS (SELECT nconst_a, nconst_b, count(*) AS pairs,
  CASE WHEN count(u) > 0 THEN sum(u) / (10.0 * count(u)) END AS avg_rating FROM rp GROUP BY 1, 2)
SELECT * FROM byid
