WITH before AS (
  SELECT DISTINCT kind, page_key FROM page_store
  WHERE fetched_at < TIMESTAMP '2024-07-01 00:00:00' AND html IS NOT NULL AND length(html) > 0
), batch AS (
  SELECT *, row_number() OVER (PARTITION BY kind, page_key ORDER BY fetched_at, fetch_id) AS rn
  FROM page_store WHERE fetched_at >= TIMESTAMP '2024-07-01 00:00:00' AND html IS NOT NULL AND length(html) > 0
)
SELECT fetch_id, kind, page_key, url, html, fetched_at FROM batch b
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM before e WHERE e.kind = b.kind AND e.page_key = b.page_key)
