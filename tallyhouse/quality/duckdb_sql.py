"""DuckDB reference queries that the tests use to verify the data quality reports."""

from tallyhouse.plans import duckdb_sql as plans

PREVIEW_SOURCE = """
SELECT seq, type AS event_type, created_at, actor.login AS actor, repo.name AS repo
FROM event_history WHERE seq = (SELECT min(seq) FROM event_history)"""

REJECTED_DOCUMENTS = f"""
SELECT seq, event_type, created_text AS created_at, reason
FROM (
    SELECT *, CASE
        WHEN created_text IS NULL THEN 'no_time'
        WHEN created_at IS NULL THEN 'bad_time'
        WHEN created_at < '2015-01-01' THEN 'before_start'
        WHEN actor IS NULL THEN 'no_actor'
        WHEN repo IS NULL THEN 'no_repo'
        WHEN no_payload THEN 'no_payload'
        WHEN bool_or(broken) OVER (PARTITION BY event_type, date_trunc('hour', created_at))
            THEN 'failed_hour' END AS reason
    FROM ({plans.EVENTS}) WHERE event_type IN ('PushEvent', 'PullRequestEvent'))
WHERE reason IS NOT NULL"""

UPSERT_CHANGE_PREVIEW = f"""
SELECT created_at, actor, repo,
       CASE WHEN stored.actor IS NULL THEN 'insert'
            WHEN batch.actor IS NULL THEN 'kept'
            WHEN stored.ref = batch.ref AND stored.commit_count = batch.commit_count THEN 'same'
            ELSE 'update' END AS outcome,
       stored.ref AS old_ref, batch.ref AS new_ref,
       stored.commit_count AS old_commit_count, batch.commit_count AS new_commit_count
FROM stored_pushes AS stored
FULL JOIN ({plans.pushes_sql(plans.VALID_EVENTS)}) AS batch USING (created_at, actor, repo)"""

KEY_COLLISION_REPORT = f"""
WITH marked AS (
    SELECT *, max(seq) OVER (PARTITION BY event_type, created_at, actor, repo) AS winner,
           event_id IS NULL OR seq = max(seq) OVER (
               PARTITION BY event_type, created_at, actor, repo, event_id) AS represents
    FROM ({plans.VALID_EVENTS}))
SELECT event_type, created_at, actor, repo, count(*) AS documents,
       count(*) FILTER (represents) AS distinct_events, max(seq) AS winner_seq,
       sum(commit_count) FILTER (represents AND seq <> winner AND event_type = 'PushEvent')::BIGINT
           AS lost_commits
FROM marked GROUP BY ALL HAVING distinct_events >= 2"""

LATE_ARRIVAL_REPORT = f"""
SELECT event_type, hour_start, count(*) AS documents,
       count(*) FILTER (received_at >= hour_start + INTERVAL 1 HOUR) AS missed_hour,
       count(*) FILTER (received_at >= created_at::DATE + INTERVAL 1 DAY) AS missed_day,
       count(*) FILTER (received_at IS NULL) AS unknown_arrival,
       floor(max(epoch_us(received_at) - epoch_us(created_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM ({plans.TIMED_EVENTS}) GROUP BY ALL"""

ARRIVAL_DELAY_PERCENTILES = f"""
WITH delays AS (
    SELECT floor((epoch_us(received_at) - epoch_us(created_at)) / 1e6)::BIGINT AS delay_seconds,
           row_number() OVER (ORDER BY delay_seconds) AS place, count(*) OVER () AS documents
    FROM ({plans.TIMED_EVENTS}) WHERE received_at IS NOT NULL)
SELECT percentile, delay_seconds, documents
FROM delays JOIN (SELECT unnest([50, 90, 95, 99]) AS percentile)
     ON place = (documents * percentile + 99) // 100"""

AUDIT_EVENT_LINES = f"""
SELECT line_id, file_name, CASE
    WHEN regexp_full_match(line, ' *') THEN 'blank'
    WHEN object IS NULL THEN 'not_an_object'
    WHEN event_type IS NULL OR event_type NOT IN ('PushEvent', 'PullRequestEvent') THEN 'other_type'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN actor IS NULL OR repo IS NULL THEN 'bad_key'
    WHEN payload IS NULL THEN 'bad_payload'
    WHEN event_type = 'PushEvent' AND (json_type(payload, '$.ref') <> 'VARCHAR'
        OR json_type(payload, '$.commits') NOT IN ('ARRAY', 'NULL')) THEN 'bad_payload'
    WHEN event_type = 'PullRequestEvent'
        AND NOT list_has_all(json_keys(payload), ['action', 'number']) THEN 'bad_payload'
    ELSE 'ok' END AS verdict
FROM ({plans.LINE_ENVELOPES})"""

EVENT_FIELD_INVENTORY = f"""
WITH outer_fields AS (
    SELECT line_id, event_type, field.key AS path, field.value, field.type
    FROM (SELECT line_id, event_type, object FROM ({plans.LINE_OBJECTS})),
         json_each(object) AS field),
fields AS (
    SELECT line_id, event_type, path, type FROM outer_fields
    UNION ALL
    SELECT line_id, event_type, parent.path || '.' || field.key, field.type
    FROM (FROM outer_fields WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS field)
SELECT event_type, path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT line_id) AS line_count, min(line_id) AS first_line_id
FROM fields GROUP BY ALL"""

UNLOADED_HOURS = f"""
WITH gaps AS (
    SELECT event_type, hour + INTERVAL 1 HOUR AS gap_start,
           lead(hour) OVER (PARTITION BY event_type ORDER BY hour) AS gap_end
    FROM (SELECT DISTINCT event_type, date_trunc('hour', created_at) AS hour
          FROM ({plans.STORED_FACTS})))
SELECT event_type, strftime(gap_start, '%Y-%m-%dT%H:%M:%SZ') AS interval_start,
       strftime(gap_end, '%Y-%m-%dT%H:%M:%SZ') AS interval_end,
       date_diff('hour', gap_start, gap_end) AS hour_count,
       strftime(gap_start, '%Y_%m_%d') AS first_partition
FROM gaps WHERE gap_start < gap_end"""

LOW_VOLUME_HOURS = f"""
WITH hours AS (
    SELECT event_type, date_trunc('hour', created_at) AS hour_start, count(*) AS fact_rows,
           strftime(created_at, '%a %H') AS hour_of_week
    FROM ({plans.STORED_FACTS}) GROUP BY ALL)
SELECT event_type, hour_start, fact_rows, usual_rows
FROM hours JOIN (SELECT event_type, hour_of_week, {plans.percentile("fact_rows", 50)} AS usual_rows
                 FROM hours GROUP BY ALL) USING (event_type, hour_of_week)
WHERE 2 * fact_rows < usual_rows"""

MART_TOTALS_CHECK = """
SELECT *, user_pushes IS NOT DISTINCT FROM repo_pushes
          AND user_commits IS NOT DISTINCT FROM repo_commits AS in_step
FROM (SELECT event_date, sum(push_count)::BIGINT AS user_pushes,
             sum(total_commits)::BIGINT AS user_commits FROM published_user_days GROUP BY ALL)
FULL JOIN (SELECT event_date, sum(total_pushes)::BIGINT AS repo_pushes,
                  sum(total_commits)::BIGINT AS repo_commits FROM published_repo_days GROUP BY ALL)
     USING (event_date)"""


def _reconcile_sql(
    mart: str,
    expected_sql: str,
    published_table: str,
    key_column: str,
    measures: list[str],
) -> str:
    measures_match = " AND ".join(
        f"e.{measure} IS NOT DISTINCT FROM p.{measure}" for measure in measures
    )
    return f"""
SELECT '{mart}' AS mart, event_date,
       count(*) FILTER (p.{key_column} IS NULL) AS missing_rows,
       count(*) FILTER (e.{key_column} IS NULL) AS extra_rows,
       count(*) FILTER (e.{key_column} = p.{key_column} AND NOT ({measures_match})) AS changed_rows,
       count(*) FILTER (e.{key_column} = p.{key_column} AND {measures_match}) AS same_rows
FROM ({expected_sql}) AS e FULL JOIN {published_table} AS p USING (event_date, {key_column}) GROUP BY ALL"""


_STALE_USER_DAYS = _reconcile_sql(
    "user",
    plans.USER_ACTIVITY,
    "published_user_days",
    "actor",
    ["push_count", "pr_count", "total_commits"],
)

_STALE_REPOSITORY_DAYS = _reconcile_sql(
    "repo",
    plans.REPOSITORY_STATS,
    "published_repo_days",
    "repo",
    [
        "total_pushes",
        "total_commits",
        "unique_contributors",
        "total_pr_opened",
        "total_pr_closed",
    ],
)

STALE_MART_DAYS = f"{_STALE_USER_DAYS} UNION ALL {_STALE_REPOSITORY_DAYS}"

SENSOR_READING_AUDIT = f"""
WITH band AS ({plans.TEMPERATURE_BAND})
SELECT room_id, CASE
    WHEN out_in IS DISTINCT FROM 'In' THEN 'not_indoor'
    WHEN temp IS NULL THEN 'no_temp'
    WHEN temp < low THEN 'below_band'
    WHEN temp > high THEN 'above_band'
    WHEN noted_date IS NULL THEN 'kept_undated'
    WHEN noted_date_dt IS NOT NULL THEN 'kept'
    ELSE 'bad_date' END AS outcome, count(*) AS readings, low, high
FROM (SELECT *, (SELECT low FROM band) AS low, (SELECT high FROM band) AS high
      FROM ({plans.DATED_READINGS}))
GROUP BY ALL"""
