-- movie_pages: the expected result, over the CTEs of graph.sql.
, rows AS (SELECT DISTINCT * FROM credits),
cast_lists AS (
  SELECT r.tconst, list(struct_pack(nconst := r.nconst, name := p.primaryName, category := r.category, characters := r.characters)
                        ORDER BY r.ordering) AS people
  FROM rows r JOIN people p ON r.nconst = p.nconst GROUP BY r.tconst),
others AS (
  SELECT DISTINCT a.tconst, b.tconst AS other, m.averageRating AS rating
  FROM rows a JOIN rows b ON a.nconst = b.nconst AND a.tconst <> b.tconst JOIN movies m ON m.tconst = b.tconst),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY rating DESC NULLS LAST, other) AS place FROM others),
more_lists AS (SELECT tconst, list(other ORDER BY place) AS more FROM ranked WHERE place <= 10 GROUP BY tconst)
SELECT m.tconst, m.primaryTitle, m.startYear, m.genres, m.averageRating, coalesce(c.people, []) AS people, coalesce(o.more, []) AS more
FROM movies m LEFT JOIN cast_lists c ON m.tconst = c.tconst LEFT JOIN more_lists o ON m.tconst = o.tconst
