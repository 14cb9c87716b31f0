SELECT DISTINCT fetch_id, problem FROM (
  SELECT s.fetch_id, 'no_attempt' AS problem FROM page_store s
  WHERE NOT EXISTS (SELECT 1 FROM fetch_attempts a WHERE a.fetch_id = s.fetch_id)
  UNION ALL
  SELECT a.fetch_id, 'orphan_attempt' FROM fetch_attempts a
  WHERE a.fetch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM page_store s WHERE s.fetch_id = a.fetch_id)
  UNION ALL
  SELECT s.fetch_id, 'outcome_mismatch' FROM page_store s JOIN fetch_attempts a ON a.fetch_id = s.fetch_id
  WHERE (a.outcome = 'ok' AND NOT (s.html IS NOT NULL AND length(s.html) > 0))
     OR (a.outcome = 'empty' AND s.html IS NOT NULL AND length(s.html) > 0) OR a.outcome = 'timeout'
  UNION ALL
  SELECT s.fetch_id, 'url_mismatch' FROM page_store s JOIN fetch_attempts a ON a.fetch_id = s.fetch_id
  WHERE s.url IS DISTINCT FROM a.url
)
