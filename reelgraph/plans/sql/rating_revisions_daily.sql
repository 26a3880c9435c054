-- rating_revisions_daily: the expected result, over the CTEs of graph.sql.
SELECT CAST(updated_at AS DATE) AS day, count(DISTINCT update_id) AS revisions, count(DISTINCT tconst) AS titles,
       count(DISTINCT CASE WHEN ingested_at > updated_at + INTERVAL 1 HOUR THEN update_id END) AS late
FROM rating_updates GROUP BY 1
