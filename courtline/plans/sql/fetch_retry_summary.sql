SELECT url, count(*) AS attempts, count_if(outcome = 'timeout') AS timeouts, count_if(outcome = 'empty') AS empties,
       count_if(outcome = 'ok') AS oks, max(attempt) AS max_attempt, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at, arg_max(outcome, (started_at, attempt_id)) AS last_outcome,
       count_if(outcome = 'ok') > 0 AS succeeded
FROM fetch_attempts GROUP BY url
