-- stream_genre_decade_report: the expected result, over the CTEs of graph.sql.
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
  WHERE b.titleType = 'movie' AND r.numVotes >= 1000)
SELECT decade, genre, ((20 * sum(u) + count(u)) // (2 * count(u))) / 100.0 AS avgRating
FROM (SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, unnest(genres) AS genre,
             CAST(round(averageRating * 10) AS BIGINT) AS u
      FROM live WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL)
GROUP BY decade, genre
