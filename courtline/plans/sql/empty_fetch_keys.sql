SELECT kind, page_key, arg_max(url, (fetched_at, fetch_id)) AS url, count(*) AS empty_fetches,
       count_if(html IS NULL) AS null_html, max(fetched_at) AS last_fetched_at
FROM page_store GROUP BY kind, page_key
HAVING count_if(html IS NOT NULL AND length(html) > 0) = 0
