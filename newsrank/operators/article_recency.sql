-- Recency of each linked article: 1 - age / largest age over dated pairs,
-- 1 for dated articles when the largest age is 0.
WITH dated AS (
  SELECT p.article_id, a.article_date, CAST(DATE '2022-09-01' - a.article_date AS INTEGER) AS age_days
  FROM categorized_pairs p JOIN clean_articles a USING (article_id)
), oldest AS (SELECT max(age_days) AS m FROM dated)
SELECT DISTINCT article_id, article_date, age_days,
  CAST(CASE WHEN age_days IS NULL THEN NULL
            WHEN (SELECT m FROM oldest) = 0 THEN 1.0
            ELSE 1.0 - age_days / CAST((SELECT m FROM oldest) AS DOUBLE) END AS DOUBLE) AS recency
FROM dated
