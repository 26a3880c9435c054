-- person_neighborhood: the expected result, over the CTEs of graph.sql.
, seeds AS (SELECT nconst, primaryName AS seed FROM people WHERE primaryName = (SELECT primaryName FROM people WHERE nconst = 'nm0000002')),
paths AS (SELECT s.seed, p.nconst_a AS seed_nconst, p.tconst, p.ordering_a AS seed_ordering,
                 p.nconst_b AS other_nconst, p.ordering_b AS other_ordering
          FROM pairs p JOIN seeds s ON p.nconst_a = s.nconst
          ORDER BY p.tconst, p.ordering_a, p.ordering_b LIMIT 50)
SELECT * FROM paths
