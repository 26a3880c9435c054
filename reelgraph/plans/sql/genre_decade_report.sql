-- genre_decade_report: the expected result, over the CTEs of graph.sql.
SELECT decade, genre, ((20 * sum(u) + count(u)) // (2 * count(u))) / 100.0 AS avgRating
FROM (SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, unnest(genres) AS genre,
             CAST(round(averageRating * 10) AS BIGINT) AS u FROM rated)
GROUP BY decade, genre ORDER BY decade, genre
