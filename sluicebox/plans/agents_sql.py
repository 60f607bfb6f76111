"""DuckDB SQL reference implementation of the ``episode_returns`` job."""

EPISODE_RETURNS = """
WITH episodes AS (
    SELECT run_id, episode_no, count(*) AS n_steps, coalesce(sum(reward) FILTER (NOT done), 0) AS score,
           bool_or(done) AS is_finished
    FROM (SELECT DISTINCT * FROM agent_steps) GROUP BY ALL
), smoothed AS (
    SELECT *, avg(score) OVER (PARTITION BY run_id ORDER BY episode_no ROWS 19 PRECEDING) AS trailing_mean FROM episodes
)
SELECT *, episode_no IS NOT DISTINCT FROM min(episode_no) FILTER (trailing_mean >= 150) OVER run AS is_first_solved,
       max(score) OVER run AS run_best, avg(score) OVER run AS run_mean
FROM smoothed WINDOW run AS (PARTITION BY run_id)"""
