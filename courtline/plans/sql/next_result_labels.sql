SELECT game_id, team, season, date, won, target FROM labelled
