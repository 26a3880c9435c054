-- The cleaned graph over the raw dumps: movies, people and credits as CTEs.
WITH movies AS (
  SELECT b.tconst,
         CASE WHEN b.primaryTitle = '\N' THEN NULL ELSE b.primaryTitle END AS primaryTitle,
         CASE WHEN regexp_matches(b.startYear, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(b.startYear, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS startYear,
         CASE WHEN regexp_matches(b.runtimeMinutes, '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(b.runtimeMinutes, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS runtimeMinutes,
         CASE WHEN b.genres = '\N' OR b.genres = '' THEN NULL ELSE string_split(b.genres, ',') END AS genres,
         r.averageRating,
         r.numVotes
  FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
  WHERE b.titleType = 'movie' AND r.numVotes >= 1000
),
kept AS (
  SELECT replace(tconst, '"', '') AS tconst, ordering, replace(nconst, '"', '') AS nconst,
         replace(category, '"', '') AS category, replace(characters, '"', '') AS characters
  FROM title_principals
  WHERE replace(category, '"', '') IN ('actor', 'actress', 'director')
    AND replace(tconst, '"', '') IN (SELECT tconst FROM movies)
),
people AS (
  SELECT nconst,
         CASE WHEN primaryName = '\N' THEN NULL ELSE primaryName END AS primaryName,
         CASE WHEN primaryProfession = '\N' OR primaryProfession = '' THEN NULL
              ELSE string_split(primaryProfession, ',') END AS primaryProfession,
         CASE WHEN knownForTitles = '\N' OR knownForTitles = '' THEN NULL
              ELSE string_split(knownForTitles, ',') END AS knownForTitles
  FROM name_basics
  WHERE nconst IN (SELECT nconst FROM kept)
),
credits AS (
  SELECT tconst, ordering, nconst, category, CASE WHEN characters = '\N' THEN NULL ELSE characters END AS characters
  FROM kept
  WHERE nconst IN (SELECT nconst FROM name_basics)
),
rated AS (
  SELECT * FROM movies WHERE runtimeMinutes IS NOT NULL AND averageRating IS NOT NULL
),
-- Every ordered pair of two different credit rows on one movie (copies are different rows).
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY ordering) AS rid FROM credits
),
pairs AS (
  SELECT a.tconst, a.nconst AS nconst_a, a.ordering AS ordering_a, a.category AS category_a,
         b.nconst AS nconst_b, b.ordering AS ordering_b, b.category AS category_b
  FROM numbered a JOIN numbered b ON a.tconst = b.tconst AND a.rid <> b.rid
)
