-- collaborations: the expected result, over the CTEs of graph.sql.
, e AS (SELECT DISTINCT c.tconst, c.nconst, p.name, p.match, m.primaryTitle
  FROM credits c JOIN movies m ON c.tconst = m.tconst JOIN (SELECT nconst, primaryName AS name, list_has_any(coalesce(primaryProfession, []), ['actor', 'actress']) AS match FROM people WHERE primaryName IS NOT NULL) p ON c.nconst = p.nconst WHERE m.startYear = 2022),
cp AS (SELECT DISTINCT a.tconst, a.primaryTitle, least(a.name, b.name) AS person1, greatest(a.name, b.name) AS person2
  FROM e a JOIN e b ON a.tconst = b.tconst AND a.nconst < b.nconst WHERE a.match OR b.match),
co AS (SELECT person1, person2, count(*) AS collab_count,
  list_sort(list(DISTINCT primaryTitle) FILTER (WHERE primaryTitle IS NOT NULL)) AS movie_list
  FROM cp GROUP BY person1, person2)
SELECT * FROM co ORDER BY collab_count DESC, person1, person2
