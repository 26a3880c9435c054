-- lookup_people_by_name: the expected result, over the CTEs of graph.sql.
SELECT * FROM people WHERE primaryName = (SELECT primaryName FROM people WHERE nconst = 'nm0000002')
