-- title_subgraph: the expected result, over the CTEs of graph.sql.
, paths AS (
  SELECT * FROM (
    SELECT m.primaryTitle AS seed, c.tconst, c.ordering, c.nconst,
           row_number() OVER (PARTITION BY m.primaryTitle ORDER BY c.tconst, c.ordering) AS rn
    FROM credits c JOIN movies m ON c.tconst = m.tconst WHERE m.primaryTitle IS NOT NULL) WHERE rn <= 50)
SELECT DISTINCT seed, 'node' AS element, tconst AS id, NULL AS end_node, NULL AS ordering, 'Movie' AS label, seed AS caption FROM paths
UNION ALL
SELECT DISTINCT seed, 'node', p.nconst, NULL, NULL, 'Person', coalesce(n.primaryName, p.nconst)
FROM paths p JOIN people n ON p.nconst = n.nconst
UNION ALL
SELECT DISTINCT seed, 'edge', nconst, tconst, ordering, 'WORKED_ON', NULL FROM paths
