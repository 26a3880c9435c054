-- refresh_graph: the expected result, over the CTEs of graph.sql.
, latest AS (
  SELECT tconst, averageRating, numVotes, CAST(updated_at AS TIMESTAMP) AS updated_at, update_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM rating_updates WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL) WHERE rn = 1),
effective AS (
  SELECT tconst, averageRating, numVotes FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM latest)
  UNION ALL SELECT tconst, averageRating, numVotes FROM latest),
live AS (
  SELECT b.tconst,
         CASE WHEN b.primaryTitle = '\N' THEN NULL ELSE b.primaryTitle END AS primaryTitle,
         CASE WHEN regexp_matches(b.startYear, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(b.startYear, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS startYear,
         CASE WHEN regexp_matches(b.runtimeMinutes, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(b.runtimeMinutes, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS runtimeMinutes,
         CASE WHEN b.genres = '\N' OR b.genres = '' THEN NULL ELSE string_split(b.genres, ',') END AS genres,
         r.averageRating, r.numVotes
  FROM title_basics b JOIN effective r ON b.tconst = r.tconst
  WHERE b.titleType = 'movie' AND r.numVotes >= 1000),
live_credits AS (
  SELECT replace(tconst, '"', '') AS tconst, ordering, replace(nconst, '"', '') AS nconst
  FROM title_principals
  WHERE replace(category, '"', '') IN ('actor', 'actress', 'director')
    AND replace(tconst, '"', '') IN (SELECT tconst FROM live)
    AND replace(nconst, '"', '') IN (SELECT nconst FROM name_basics)),
old_records AS (
  SELECT 'movies' AS table_name, tconst AS id, NULL AS ordering FROM movies
  UNION SELECT 'people', nconst, NULL FROM people
  UNION SELECT 'credits', tconst, ordering FROM credits),
new_records AS (
  SELECT 'movies' AS table_name, tconst AS id, NULL AS ordering FROM live
  UNION SELECT 'people', nconst, NULL FROM live_credits
  UNION SELECT 'credits', tconst, ordering FROM live_credits)
SELECT *, 'added' AS change FROM (SELECT * FROM new_records EXCEPT SELECT * FROM old_records)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM old_records EXCEPT SELECT * FROM new_records)
UNION ALL
SELECT 'movies', l.tconst, NULL, 'changed' FROM live l JOIN movies m ON l.tconst = m.tconst
WHERE l.averageRating IS DISTINCT FROM m.averageRating OR l.numVotes IS DISTINCT FROM m.numVotes
