-- decade_runtime_report: the expected result, over the CTEs of graph.sql.
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade,
  CAST(floor(runtimeMinutes / 10) * 10 AS BIGINT) AS runtimeBucket, count(*) AS movies,
  ((20 * sum(CAST(round(averageRating * 10) AS BIGINT)) + count(*)) // (2 * count(*))) / 100.0 AS avgRating
FROM rated GROUP BY 1, 2
