WITH leagues AS (
  SELECT DISTINCT regexp_extract(regexp_replace(regexp_replace(url, '^[a-zA-Z]+://[^/]*', ''), '[?#].*$', ''),
                                 '^/leagues/([^/]+)_([0-9]{4})_games(-[^/]+)?\.html$', 1) AS league
  FROM page_store
), seeds AS (
  SELECT league, CAST(s AS INTEGER) AS season, league || '_' || CAST(s AS VARCHAR) || '_games.html' AS page_key
  FROM leagues, range(2016, 2025) t(s) WHERE league <> ''
)
SELECT league, season, page_key, 'https://www.hoopsarchive.example/leagues/' || page_key AS url,
       EXISTS (SELECT 1 FROM page_store p WHERE p.kind = 'index' AND p.page_key = seeds.page_key
               AND p.html IS NOT NULL AND length(p.html) > 0) AS stored
FROM seeds
