-- top_genre_per_decade: the expected result, over the CTEs of graph.sql.
, gd AS (SELECT decade, genre, ((20 * sum(u) + count(u)) // (2 * count(u))) / 100.0 AS avgRating
FROM (SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, unnest(genres) AS genre,
             CAST(round(averageRating * 10) AS BIGINT) AS u FROM rated)
GROUP BY decade, genre),
top AS (SELECT decade, genre, avgRating AS maxAvgRating FROM gd
        WHERE decade IS NOT NULL AND avgRating = (SELECT max(avgRating) FROM gd g2 WHERE g2.decade = gd.decade))
SELECT * FROM top
