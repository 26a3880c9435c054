-- pair_ratings_by_name: the expected result, over the CTEs of graph.sql.
, rp AS (SELECT p.*, CAST(round(m.averageRating * 10) AS BIGINT) AS u FROM pairs p JOIN movies m ON p.tconst = m.tconst), byname AS (SELECT pa.primaryName AS name_a, pb.primaryName AS name_b, count(*) AS pairs, sum(u) / (10.0 * count(*)) AS avg_rating
FROM rp JOIN people pa ON rp.nconst_a = pa.nconst JOIN people pb ON rp.nconst_b = pb.nconst
WHERE u IS NOT NULL AND pa.primaryName IS NOT NULL AND pb.primaryName IS NOT NULL GROUP BY 1, 2)
SELECT * FROM byname
