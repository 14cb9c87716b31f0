WITH code AS (SELECT team FROM games ORDER BY date, game_id, home LIMIT 1)
SELECT game_id, date, season, home, team_opp, total, total_opp, won, target,
       CAST(row_number() OVER (ORDER BY date, game_id) AS INTEGER) AS n
FROM labelled WHERE team = (SELECT team FROM code)
