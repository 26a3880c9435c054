-- dangling_credits: the expected result, over the CTEs of graph.sql.
SELECT tconst, ordering, nconst, category FROM kept WHERE nconst NOT IN (SELECT nconst FROM name_basics)
