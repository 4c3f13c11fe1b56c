-- Pairs per non-null source and the percent rank of that volume among sources.
SELECT source, source_count,
       CAST(percent_rank() OVER (ORDER BY source_count) AS DOUBLE) AS source_reliability
FROM (SELECT source, CAST(count(*) AS BIGINT) AS source_count
      FROM categorized_pairs WHERE source IS NOT NULL GROUP BY source)
