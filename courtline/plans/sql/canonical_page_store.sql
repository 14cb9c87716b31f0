SELECT kind, page_key, fetch_id, url, html, fetched_at, fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, page_key ORDER BY
           CASE WHEN html IS NOT NULL AND length(html) > 0 THEN 0 ELSE 1 END, fetched_at, fetch_id) AS rn,
         count(*) OVER (PARTITION BY kind, page_key) AS fetches,
         count_if(html IS NOT NULL AND length(html) > 0) OVER (PARTITION BY kind, page_key) AS full_fetches
  FROM page_store
) WHERE rn = 1 AND full_fetches > 0
