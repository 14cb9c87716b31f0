SELECT game_id, team, season, date, row_number() OVER (ORDER BY date, game_id, home) - 1 AS row_idx FROM games
