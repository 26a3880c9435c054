-- build_credits: the expected result, over the CTEs of graph.sql.
SELECT * FROM credits
