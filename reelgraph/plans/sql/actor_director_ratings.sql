-- actor_director_ratings: the expected result, over the CTEs of graph.sql.
SELECT p.nconst_a AS actor_nconst, p.nconst_b AS director_nconst, any_value(a.primaryName) AS actor_name,
       any_value(d.primaryName) AS director_name, count(*) AS pairs, count(DISTINCT p.tconst) AS movies,
       sum(CAST(round(m.averageRating * 10) AS BIGINT)) / (10.0 * count(m.averageRating)) AS avg_rating
FROM pairs p JOIN movies m ON p.tconst = m.tconst
JOIN people a ON a.nconst = p.nconst_a JOIN people d ON d.nconst = p.nconst_b
WHERE p.category_a IN ('actor', 'actress') AND p.category_b = 'director'
GROUP BY 1, 2
