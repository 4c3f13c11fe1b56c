-- Weekly category mix of each client's kept, dated pairs and its change since
-- the client's previous week with that category.
WITH w AS (
  SELECT p.client_id, CAST(date_trunc('week', a.article_date) AS DATE) AS week_start, p.category,
         CAST(count(*) AS BIGINT) AS pairs
  FROM categorized_pairs p JOIN clean_articles a USING (article_id)
  WHERE p.category <> 'Descartable' AND a.article_date IS NOT NULL
  GROUP BY ALL
), s AS (
  SELECT *, pairs / CAST(sum(pairs) OVER (PARTITION BY client_id, week_start) AS DOUBLE) AS share FROM w
)
SELECT *, share - lag(share) OVER (PARTITION BY client_id, category ORDER BY week_start) AS share_change FROM s
