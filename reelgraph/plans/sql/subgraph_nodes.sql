-- subgraph_nodes: the expected result, over the CTEs of graph.sql.
, seeds AS (SELECT nconst, primaryName AS seed FROM people WHERE primaryName = (SELECT primaryName FROM people WHERE nconst = 'nm0000002')),
paths AS (SELECT s.seed, p.nconst_a AS seed_nconst, p.tconst, p.ordering_a AS seed_ordering,
                 p.nconst_b AS other_nconst, p.ordering_b AS other_ordering
          FROM pairs p JOIN seeds s ON p.nconst_a = s.nconst
          ORDER BY p.tconst, p.ordering_a, p.ordering_b LIMIT 50)
SELECT DISTINCT x.seed, x.id, 'Person' AS label, coalesce(p.primaryName, x.id) AS caption
FROM (SELECT seed, seed_nconst AS id FROM paths UNION SELECT seed, other_nconst FROM paths) x
LEFT JOIN people p ON p.nconst = x.id
UNION ALL
SELECT DISTINCT x.seed, x.id, 'Movie', coalesce(m.primaryTitle, x.id)
FROM (SELECT DISTINCT seed, tconst AS id FROM paths) x LEFT JOIN movies m ON m.tconst = x.id
