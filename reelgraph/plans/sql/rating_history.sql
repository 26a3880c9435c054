-- rating_history: the expected result, over the CTEs of graph.sql.
, revised AS (
  SELECT tconst, averageRating, numVotes, CAST(updated_at AS TIMESTAMP) AS valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, updated_at ORDER BY update_id DESC) AS rn
    FROM rating_updates WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL) WHERE rn = 1),
versions AS (
  SELECT tconst, averageRating, numVotes, CAST(NULL AS TIMESTAMP) AS valid_from FROM title_ratings
  UNION ALL SELECT * FROM revised)
SELECT *, lead(valid_from) OVER (PARTITION BY tconst ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions
