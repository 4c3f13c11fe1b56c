-- Kept pairs with weights, own-topic percentile, score and rank per client.
WITH percentiles AS (
  UNPIVOT (SELECT client_id, article_id, COLUMNS('_percentile$') FROM pair_signals)
  ON COLUMNS(* EXCLUDE (client_id, article_id)) INTO NAME measure VALUE share
), own AS (
  SELECT client_id AS c, article_id AS a, label, weight, share
  FROM percentiles JOIN topics ON measure = topic_key || '_percentile'
), parts AS (
  SELECT s.*,
    CAST(w.participation_weight AS DOUBLE) AS participation_weight,
    CAST(coalesce(weight, 0.5) AS DOUBLE) AS category_weight,
    CAST(coalesce(share, 0) AS DOUBLE) AS own_topic_percentile
  FROM pair_signals s JOIN participation_weights w ON w.participation = s.participation
  LEFT JOIN own ON c = client_id AND a = article_id AND label = category
), scored AS (
  SELECT *, participation_weight * category_weight + (source_reliability + recency) AS score FROM parts
)
SELECT *, CAST(row_number() OVER best AS BIGINT) AS rank FROM scored
WINDOW best AS (PARTITION BY client_id ORDER BY score DESC NULLS LAST, own_topic_percentile DESC NULLS LAST, article_id)
