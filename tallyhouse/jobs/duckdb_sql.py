"""DuckDB reference queries that give the expected output of each batch job in tests."""

from tallyhouse.plans import duckdb_sql as plans

LOAD_PUSH_EVENTS = plans.upsert_sql("stored_pushes", plans.PUSH_EVENTS)

LOAD_PULL_REQUEST_EVENTS = plans.upsert_sql(
    "stored_pull_requests", plans.PULL_REQUEST_EVENTS
)

LOAD_ONE_HOUR = plans.upsert_facts_sql(
    f"FROM ({plans.VALID_HOUR_EVENTS}) WHERE hour_start = '2015-02-28 15:00:00'"
)

CATCH_UP_HOURLY_LOADS = f"""
WITH hours AS (
    SELECT event_type, hour_start, count(*) AS documents, count(*) FILTER (broken) AS broken,
           count(DISTINCT (created_at, actor, repo)) FILTER (is_stored IS NULL) AS inserted,
           count(DISTINCT (created_at, actor, repo)) FILTER (is_stored) AS updated
    FROM ({plans.TIMED_EVENTS})
    LEFT JOIN (SELECT event_type, created_at, actor, repo, true AS is_stored
               FROM ({plans.STORED_FACTS})) USING (event_type, created_at, actor, repo)
    WHERE created_at >= '2015-01-01' GROUP BY ALL)
SELECT event_type, hour_start, documents, broken, if(broken > 0, 'failed', 'loaded') AS status,
       if(broken > 0, 0, inserted) AS inserted, if(broken > 0, 0, updated) AS updated
FROM hours"""

LOAD_EVENT_FILES = f"""
WITH usable AS (
    SELECT *, event_type = 'PushEvent' AS is_push FROM ({plans.LINE_ENVELOPES})
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND created_at IS NOT NULL
      AND actor IS NOT NULL AND repo IS NOT NULL AND payload IS NOT NULL
      AND coalesce(json_type(payload, '$.ref'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(payload, '$.action'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(payload, '$.commits'), 'NULL') IN ('NULL', 'ARRAY')
      AND (coalesce(json_type(payload, '$.number'), 'NULL') = 'NULL'
           OR json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT')
              AND try_cast(payload ->> '$.number' AS INT) IS NOT NULL))
SELECT event_type, created_at, actor, repo,
       if(is_push, replace(coalesce(payload ->> '$.ref', ''), 'refs/heads/', ''), NULL) AS ref,
       if(is_push, coalesce(json_array_length(payload, '$.commits'), 0), NULL)::INT AS commit_count,
       if(is_push, NULL, try_cast(payload ->> '$.number' AS INT)) AS pr_number,
       if(is_push, NULL, payload ->> '$.action') AS action
FROM usable
QUALIFY row_number() OVER (PARTITION BY event_type, created_at, actor, repo
    ORDER BY ref DESC, commit_count DESC, pr_number DESC NULLS LAST, action DESC NULLS LAST) = 1"""

LOAD_FACTS_INTO_DATABASE = plans.upsert_sql(
    "stored_pull_requests", plans.pull_requests_sql(plans.VALID_EVENTS)
)

LOAD_STRICT_HOURS = f"""
WITH taken AS (
    SELECT *, event_type = 'PushEvent' AS is_push, date_trunc('hour', created_at) AS hour_start,
           actor IS NOT NULL AND repo IS NOT NULL AND payload IS NOT NULL AND if(is_push,
               coalesce(json_type(payload, '$.ref'), 'VARCHAR') = 'VARCHAR'
               AND coalesce(json_type(payload, '$.commits'), 'NULL') IN ('NULL', 'ARRAY'),
               json_type(payload, '$.action') IN ('NULL', 'VARCHAR')
               AND (json_type(payload, '$.number') = 'NULL'
                    OR json_type(payload, '$.number') IN ('BIGINT', 'UBIGINT')
                       AND try_cast(payload ->> '$.number' AS INT) IS NOT NULL)) AS sound
    FROM ({plans.LINE_ENVELOPES})
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND created_at >= '2015-01-01'),
failed AS (SELECT DISTINCT event_type, hour_start FROM taken WHERE sound IS NOT true)
SELECT event_type, 'loaded' AS status, created_at, actor, repo,
       if(is_push, replace(coalesce(payload ->> '$.ref', ''), 'refs/heads/', ''), NULL) AS ref,
       if(is_push, coalesce(json_array_length(payload, '$.commits'), 0), NULL)::INT AS commit_count,
       if(is_push, NULL, try_cast(payload ->> '$.number' AS INT)) AS pr_number,
       if(is_push, NULL, payload ->> '$.action') AS action
FROM taken ANTI JOIN failed USING (event_type, hour_start)
QUALIFY line_id = max(line_id) OVER (PARTITION BY event_type, created_at, actor, repo)
UNION ALL BY NAME
SELECT event_type, 'failed' AS status, hour_start AS created_at FROM failed"""

EVENTS_TO_MARTS = plans.user_days_sql(plans.facts_sql(plans.VALID_HOUR_EVENTS))

USER_ACTIVITY_MART = plans.USER_ACTIVITY

REPOSITORY_STATS_MART = plans.REPOSITORY_STATS


def _replace_where(published_table: str, rebuilt_sql: str, condition: str) -> str:
    return f"FROM {published_table} WHERE NOT ({condition}) UNION ALL FROM ({rebuilt_sql}) WHERE {condition}"


PUBLISH_DAILY_MARTS = f"""
SELECT 'user' AS mart, event_date, actor AS name, push_count AS pushes, total_commits AS commits,
       pr_count AS pull_requests, last_activity AS last_at
FROM ({_replace_where("published_user_days", plans.USER_ACTIVITY, "event_date = '2015-02-20'")})
UNION ALL
SELECT 'repo', event_date, repo, total_pushes, total_commits, total_pr_opened, last_push
FROM ({_replace_where("published_repo_days", plans.REPOSITORY_STATS, "event_date = '2015-02-20'")})"""

BACKFILL_MARTS = _replace_where(
    "published_repo_days",
    plans.REPOSITORY_STATS,
    "event_date BETWEEN '2015-02-01' AND '2015-02-28'",
)

REFRESH_LATE_DAYS = _replace_where(
    "published_user_days",
    plans.user_days_sql(plans.upsert_facts_sql(plans.VALID_EVENTS)),
    f"event_date IN (SELECT created_at::DATE FROM ({plans.VALID_EVENTS}))",
)

ERASE_DORMANT_ACCOUNTS = f"""
WITH judged AS (
    SELECT *, max(created_at) OVER (PARTITION BY actor) < '2015-02-01' AS dormant
    FROM ({plans.STORED_FACTS})),
losing AS (SELECT created_at::DATE AS event_date, repo FROM judged WHERE dormant)
FROM published_repo_days ANTI JOIN losing USING (event_date, repo)
UNION ALL
FROM ({plans.repository_days_sql("FROM judged WHERE NOT dormant")})
SEMI JOIN losing USING (event_date, repo)"""

PARTITION_FACT_TABLES = f"""
SELECT event_type, created_at::DATE AS event_date, count(*) AS fact_rows,
       count(DISTINCT actor) AS actors, count(DISTINCT repo) AS repos,
       min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) FILTER ((ref IS NULL OR commit_count IS NULL)
                        AND (pr_number IS NULL OR action IS NULL)) AS incomplete_rows
FROM ({plans.STORED_FACTS}) GROUP BY ALL"""

CLEAN_INDOOR_READINGS = plans.CLEAN_READINGS

YEARLY_EXTREME_DAYS = plans.EXTREME_DAYS

EXPORT_EVENTS_IN_TIME_ORDER = f"""
SELECT event_type, row_number() OVER (PARTITION BY event_type ORDER BY created_at, seq)
       AS row_position, seq, created_at, actor, repo
FROM ({plans.TIMED_EVENTS})"""
