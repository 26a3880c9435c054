-- graph_import_files: the expected result, over the CTEs of graph.sql.
, wanted AS (SELECT * FROM movies WHERE startYear IS NULL OR startYear >= 1980),
placed AS (
  SELECT *, row_number() OVER (ORDER BY tconst, ordering) - 1 AS i, count(*) OVER () // 10 AS size
  FROM credits WHERE tconst IN (SELECT tconst FROM wanted))
SELECT 'title.basics_cleaned.csv' AS file,
       [tconst, nullif(primaryTitle, ''), CAST(startYear AS VARCHAR), CAST(runtimeMinutes AS VARCHAR),
        nullif(array_to_string(genres, ','), ''), CAST(averageRating AS VARCHAR), CAST(numVotes AS VARCHAR)] AS fields
FROM wanted
UNION ALL
SELECT 'name.basics_cleaned.csv',
       [nconst, nullif(primaryName, ''), nullif(array_to_string(primaryProfession, ','), ''), nullif(array_to_string(knownForTitles, ','), '')]
FROM people WHERE nconst IN (SELECT nconst FROM placed)
UNION ALL
SELECT 'title.principals_cleaned_part' || CASE WHEN size = 0 THEN 10 ELSE least(i // size, 9) + 1 END || '.csv',
       [tconst, CAST(ordering AS VARCHAR), nconst, category, nullif(characters, '')]
FROM placed
