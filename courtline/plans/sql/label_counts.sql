SELECT label, value, count, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, value) AS INTEGER) AS rank
FROM (
  SELECT 'won' AS label, CASE WHEN won THEN 'true' ELSE 'false' END AS value, count(*) AS count FROM labelled GROUP BY 2
  UNION ALL
  SELECT 'target', CAST(target AS VARCHAR), count(*) FROM labelled GROUP BY 2
)
