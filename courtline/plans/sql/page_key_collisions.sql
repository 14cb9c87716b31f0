SELECT kind, page_key, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls, count(*) AS fetches
FROM page_store GROUP BY kind, page_key HAVING count(DISTINCT url) > 1
