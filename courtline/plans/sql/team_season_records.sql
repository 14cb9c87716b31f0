SELECT team, season, count(*) AS games, count_if(won) AS wins, count_if(NOT won) AS losses,
       count_if(home = 1) AS home_games, count_if(home = 1 AND won) AS home_wins,
       count_if(home <> 1 AND won) AS away_wins, CAST(sum(total) AS BIGINT) AS points_for,
       CAST(sum(total_opp) AS BIGINT) AS points_against, count_if(won) / count(*) AS win_pct
FROM games GROUP BY team, season
