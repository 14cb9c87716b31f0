WITH idx AS (
  SELECT game_id, team, row_number() OVER (ORDER BY date, game_id, home) - 1 AS row_idx, count(*) OVER () AS n FROM games
), folds AS (
  SELECT i.*, f.fold, n - (3 - f.fold) * (n // 4) AS lo, n - (2 - f.fold) * (n // 4) AS hi
  FROM idx i, (SELECT unnest([0, 1, 2]) AS fold) f
)
SELECT CAST(fold AS INTEGER) AS fold, game_id, team, row_idx,
       CASE WHEN row_idx < lo THEN 'train' ELSE 'test' END AS role
FROM folds WHERE row_idx < hi
