SELECT CAST(home_next_all AS INTEGER) AS home_next, count(*) AS rows, count_if(target = 1) AS wins,
       count_if(target = 1) / count(*) AS win_rate
FROM labelled WHERE target IN (0, 1) GROUP BY home_next_all
