SELECT season, CAST(row_number() OVER (ORDER BY season) - 1 AS INTEGER) AS pos, rows
FROM (SELECT season, count(*) AS rows FROM games GROUP BY season)
