"""DuckDB reference queries used by the tests to verify each streaming job's final output."""

from tallyhouse.plans import duckdb_sql as plans

STREAM_INGEST_FACTS = plans.upsert_facts_sql(plans.VALID_EVENTS)

STREAM_REPOSITORY_STATS = plans.repository_days_sql(plans.facts_sql(plans.VALID_EVENTS))

STREAM_HOURLY_EVENT_COUNTS = f"""
SELECT date_trunc('hour', created_at) AS hour_start, event_type,
       count(DISTINCT (event_id, created_at)) FILTER (event_id IS NOT NULL)
       + count(*) FILTER (event_id IS NULL) AS event_count
FROM ({plans.EVENTS}) WHERE created_at IS NOT NULL GROUP BY ALL"""

STREAM_PULL_REQUEST_STATE = f"""
SELECT repo, pr_number, if(action = 'closed', 'closed', 'open') AS state, created_at AS changed_at,
       actor AS changed_by,
       min(created_at) FILTER (action = 'opened') OVER (PARTITION BY repo, pr_number) AS opened_at
FROM ({plans.TIMED_EVENTS})
WHERE event_type = 'PullRequestEvent' AND repo IS NOT NULL AND pr_number IS NOT NULL
  AND action IN ('opened', 'closed', 'reopened')
QUALIFY row_number() OVER (PARTITION BY repo, pr_number ORDER BY created_at DESC, seq DESC) = 1"""

STREAM_EVENT_FILES = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (regexp_full_match(line, ' *')) AS blank_lines,
       line_count - blank_lines - count(object) AS bad_lines,
       count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(*) FILTER (event_type = 'PullRequestEvent') AS pull_requests,
       count(object) - pushes - pull_requests AS other_events
FROM ({plans.LINE_OBJECTS}) GROUP BY file_name"""

STREAM_USER_ACTIVITY = plans.USER_ACTIVITY

STREAM_BUSY_REPOSITORIES = """
SELECT repo, window_start, count(*) AS pushes, sum(coalesce(commit_count, 0))::BIGINT AS commits,
       max(created_at) AS last_push
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
      FROM stored_pushes)
GROUP BY ALL HAVING pushes >= 3"""

STREAM_PUSHES_BEFORE_OPENING = """
SELECT actor, repo, opening.created_at AS opened_at, push.created_at AS pushed_at, pr_number, ref,
       commit_count
FROM stored_pull_requests AS opening JOIN stored_pushes AS push USING (actor, repo)
WHERE action = 'opened' AND pushed_at BETWEEN opened_at - INTERVAL 60 MINUTE AND opened_at"""

STREAM_YEARLY_EXTREME_DAYS = plans.EXTREME_DAYS
