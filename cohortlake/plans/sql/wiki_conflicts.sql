, primary_rows AS (SELECT SUBSECTION_NAME AS name, WIKI_HYPERLINK AS wiki FROM v WHERE SUBSECTION_NAME IS NOT NULL),
counted AS (
  SELECT name, count(DISTINCT wiki) + max(CASE WHEN wiki IS NULL THEN 1 ELSE 0 END) AS wiki_count
  FROM primary_rows GROUP BY name
)
SELECT c.name, CAST(c.wiki_count AS BIGINT) AS wiki_count, s.wiki AS chosen
FROM counted c LEFT JOIN sub_section s ON s.name = c.name
WHERE c.wiki_count > 1
