-- The team-game export as the models read it: typed, a game id made of the
-- date and the home team, one row per game and team (lowest export_row wins),
-- and each team's next row in (date, game_id) order.
typed AS (
  SELECT strftime(TRY_CAST(date AS DATE), '%Y%m%d') || '0' || CASE WHEN home = 1 THEN team ELSE team_opp END AS game_id,
         * REPLACE (CAST(total AS INTEGER) AS total, CAST(home AS INTEGER) AS home,
                    CAST(total_opp AS INTEGER) AS total_opp, CAST(home_opp AS INTEGER) AS home_opp,
                    CAST(index_opp AS INTEGER) AS index_opp, CAST(season AS INTEGER) AS season,
                    TRY_CAST(date AS DATE) AS date)
  FROM team_games
),
games AS (
  SELECT * EXCLUDE (rn, export_row, index_opp, mp_adv, mp_adv_opp) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team ORDER BY export_row) AS rn FROM typed
  ) WHERE rn = 1
),
labelled AS (
  SELECT *, CAST(CASE WHEN lead(won) OVER w IS NULL THEN 2 WHEN lead(won) OVER w THEN 1 ELSE 0 END AS INTEGER) AS target,
         lead(home) OVER w AS home_next_all, lead(date) OVER w AS date_next_all
  FROM games WINDOW w AS (PARTITION BY team ORDER BY date, game_id)
)
