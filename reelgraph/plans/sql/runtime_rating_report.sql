-- runtime_rating_report: the expected result, over the CTEs of graph.sql.
SELECT CAST(floor(runtimeMinutes / 10) * 10 AS BIGINT) AS runtimeBucket,
  ((20 * sum(CAST(round(averageRating * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 100.0 AS averageRating
FROM rated GROUP BY 1 ORDER BY 1
