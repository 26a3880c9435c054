-- export_credit_parts: the expected result, over the CTEs of graph.sql.
, sized AS (SELECT count(*) // 10 AS size FROM credits),
positioned AS (SELECT c.*, row_number() OVER (ORDER BY tconst, ordering) - 1 AS pos FROM credits c)
SELECT tconst, ordering, nconst, category, characters,
       CAST(CASE WHEN size = 0 THEN 10 ELSE least(pos // size, 9) + 1 END AS INTEGER) AS part
FROM positioned, sized
