-- genre_vocabulary: the expected result, over the CTEs of graph.sql.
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
  FROM training)
SELECT genre FROM vocab ORDER BY genre
