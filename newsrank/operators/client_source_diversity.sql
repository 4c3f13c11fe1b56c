-- Per client: distinct non-null sources, kept pairs, top source's share.
WITH per AS (SELECT client_id, source, count(*) AS n FROM pair_signals GROUP BY ALL)
SELECT client_id, CAST(count(source) AS BIGINT) AS sources, CAST(sum(n) AS BIGINT) AS kept_pairs,
       coalesce(max(n) FILTER (WHERE source IS NOT NULL) / CAST(sum(n) AS DOUBLE), 0.0) AS top_share
FROM per GROUP BY client_id
