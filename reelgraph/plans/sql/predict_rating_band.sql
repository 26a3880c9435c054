-- predict_rating_band: the expected result, over the CTEs of graph.sql.
, training AS (SELECT * FROM movies WHERE averageRating IS NOT NULL AND runtimeMinutes IS NOT NULL AND startYear IS NOT NULL),
vocab AS (SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS j
          FROM (SELECT DISTINCT unnest(genres) AS genre FROM training)),
dims AS (SELECT CAST(count(*) + 2 AS INTEGER) AS d FROM vocab),
rf AS (
  SELECT tconst,
    CASE WHEN CAST(trunc(averageRating) AS INTEGER) < 4 THEN 0 WHEN CAST(trunc(averageRating) AS INTEGER) < 7 THEN 1 ELSE 2 END AS ratingCategory,
    CASE WHEN runtimeMinutes < 90 THEN 0 WHEN runtimeMinutes < 120 THEN 1 WHEN runtimeMinutes < 180 THEN 2
         WHEN runtimeMinutes < 210 THEN 3 WHEN runtimeMinutes < 240 THEN 4 ELSE 5 END AS runtimeCategory,
    CASE WHEN startYear < 1925 THEN 0 WHEN startYear < 1950 THEN 1 WHEN startYear < 1975 THEN 2
         WHEN startYear < 2000 THEN 3 ELSE 4 END AS yearCategory,
    genres
  FROM training), fx AS (
  SELECT rf.ratingCategory AS label, v.j AS feature, CASE WHEN list_contains(coalesce(rf.genres, []), v.genre) THEN 1.0 ELSE 0.0 END AS x FROM rf, vocab v
  UNION ALL SELECT rf.ratingCategory, d - 2, CAST(rf.runtimeCategory AS DOUBLE) FROM rf, dims
  UNION ALL SELECT rf.ratingCategory, d - 1, CAST(rf.yearCategory AS DOUBLE) FROM rf, dims),
kn AS (SELECT count(DISTINCT ratingCategory) AS k, count(*) AS n FROM rf),
nc AS (SELECT ratingCategory AS label, count(*) AS n_c FROM rf GROUP BY 1),
sj AS (SELECT label, feature, sum(x) AS s FROM fx GROUP BY 1, 2),
tot AS (SELECT label, sum(s) AS t FROM sj GROUP BY 1),
w AS (SELECT sj.label, sj.feature, ln((nc.n_c + 1.0) / (kn.n + kn.k)) AS log_prior, ln((sj.s + 1.0) / (tot.t + dims.d)) AS log_theta
      FROM sj JOIN nc ON sj.label = nc.label JOIN tot ON sj.label = tot.label, kn, dims),
req AS (SELECT request_id AS id, coalesce(genres, []) AS g,
          coalesce(runtimeMinutes, 120) AS rt, coalesce(startYear, 2000) AS yr FROM rating_requests),
rx AS (
  SELECT req.id, v.j AS feature, 1.0 AS x FROM req JOIN vocab v ON list_contains(req.g, v.genre)
  UNION ALL SELECT id, d - 2, CASE WHEN rt < 90 THEN 0 WHEN rt < 120 THEN 1 WHEN rt < 180 THEN 2
         WHEN rt < 210 THEN 3 WHEN rt < 240 THEN 4 ELSE 5 END FROM req, dims
  UNION ALL SELECT id, d - 1, CASE WHEN yr < 1925 THEN 0 WHEN yr < 1950 THEN 1 WHEN yr < 1975 THEN 2
         WHEN yr < 2000 THEN 3 ELSE 4 END FROM req, dims),
sc AS (SELECT rx.id, w.label, max(w.log_prior) + sum(rx.x * w.log_theta) AS score FROM rx JOIN w ON rx.feature = w.feature GROUP BY 1, 2),
best AS (SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY score DESC, label) AS rn FROM sc)
SELECT id AS request_id, CAST(label AS INTEGER) AS label, ['0-4', '4-7', '7-10'][label + 1] AS band FROM best WHERE rn = 1
