SELECT CAST(home AS INTEGER) AS home, count(*) AS rows, count_if(won) AS wins, count_if(won) / count(*) AS win_rate
FROM games GROUP BY home
