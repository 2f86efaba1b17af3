"""Reference implementations of the plans in DuckDB SQL, over the tables in a data directory.

Tests compare each query with its reference SQL. Shared fragments, which other packages build on,
come first.
"""


def event_time(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-..-..T..:..:..Z')
        AND {text} >= '0001'
        AND strftime(try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = {text}
        THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"""


def percentile(value: str, percent: int) -> str:
    """Build an aggregate that selects the non-null value at position ceil(n * percent / 100)."""
    position = f"(count({value}) * {percent} + 99) // 100"
    return f"list_sort(list({value}), 'ASC', 'NULLS LAST')[{position}]"


EVENTS = f"""
SELECT seq, received_at, event_id, type AS event_type, created_at AS created_text,
       {event_time("created_at")} AS created_at, actor.login AS actor, repo.name AS repo,
       replace(coalesce(payload.ref, ''), 'refs/heads/', '') AS ref,
       coalesce(len(payload.commits), 0)::INT AS commit_count, payload.commits AS commits,
       payload.number AS pr_number, payload.action AS action, payload IS NULL AS no_payload,
       actor.login IS NULL OR repo.name IS NULL OR payload IS NULL AS broken
FROM event_history"""

TIMED_EVENTS = f"""
SELECT *, date_trunc('hour', created_at) AS hour_start FROM ({EVENTS})
WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND created_at IS NOT NULL"""

VALID_EVENTS = f"SELECT * FROM ({TIMED_EVENTS}) WHERE NOT broken"

VALID_HOUR_EVENTS = f"""
SELECT * FROM ({TIMED_EVENTS}) WHERE created_at >= '2015-01-01'
QUALIFY NOT bool_or(broken) OVER (PARTITION BY event_type, hour_start)"""


def pushes_sql(events: str) -> str:
    return _facts_by_type_sql(events, "PushEvent", "ref, commit_count")


def pull_requests_sql(events: str) -> str:
    return _facts_by_type_sql(events, "PullRequestEvent", "pr_number, action")


def _facts_by_type_sql(events: str, event_type: str, value_cols: str) -> str:
    return f"""
SELECT created_at, actor, repo, {value_cols} FROM ({events}) WHERE event_type = '{event_type}'
QUALIFY row_number() OVER (PARTITION BY created_at, actor, repo ORDER BY seq DESC) = 1"""


def upsert_sql(target_table: str, batch: str) -> str:
    return f"""
WITH batch AS ({batch})
SELECT * FROM batch
UNION ALL
SELECT * FROM {target_table} ANTI JOIN batch USING (created_at, actor, repo)"""


def tagged_facts_sql(pushes: str, pull_requests: str) -> str:
    return f"""
SELECT 'PushEvent' AS event_type, * FROM ({pushes})
UNION ALL BY NAME
SELECT 'PullRequestEvent' AS event_type, * FROM ({pull_requests})"""


def facts_sql(events: str) -> str:
    return tagged_facts_sql(pushes_sql(events), pull_requests_sql(events))


def upsert_facts_sql(events: str) -> str:
    return tagged_facts_sql(
        upsert_sql("stored_pushes", pushes_sql(events)),
        upsert_sql("stored_pull_requests", pull_requests_sql(events)),
    )


STORED_FACTS = tagged_facts_sql("FROM stored_pushes", "FROM stored_pull_requests")


def user_days_sql(facts: str) -> str:
    return f"""
WITH facts AS ({facts}),
pushes AS (
    SELECT created_at::DATE AS event_date, actor, count(*) AS n, sum(commit_count) AS commits,
           max(created_at) AS latest
    FROM facts WHERE event_type = 'PushEvent' GROUP BY ALL),
requests AS (
    SELECT created_at::DATE AS event_date, actor, count(*) AS n, max(created_at) AS latest
    FROM facts WHERE event_type = 'PullRequestEvent' GROUP BY ALL)
SELECT event_date, actor, pushes.n::INT AS push_count, requests.n::INT AS pr_count,
       commits::INT AS total_commits, greatest(pushes.latest, requests.latest) AS last_activity
FROM pushes FULL JOIN requests USING (event_date, actor)"""


def repository_days_sql(facts: str) -> str:
    return f"""
WITH facts AS (SELECT *, created_at::DATE AS event_date FROM ({facts})),
pushes AS (
    SELECT event_date, repo, count(*)::INT AS total_pushes,
           sum(commit_count)::INT AS total_commits, max(created_at) AS last_push,
           count(DISTINCT actor)::INT AS unique_contributors
    FROM facts WHERE event_type = 'PushEvent' GROUP BY ALL),
opened AS (
    SELECT event_date, repo, count(*)::INT AS total_pr_opened,
           max(pr_number) AS last_pr_opened_number, max(created_at) AS last_pr_opened_at
    FROM facts WHERE action = 'opened' GROUP BY ALL),
closed AS (
    SELECT event_date, repo, count(*)::INT AS total_pr_closed,
           max(pr_number) AS last_pr_closed_number, max(created_at) AS last_pr_closed_at
    FROM facts WHERE action = 'closed' GROUP BY ALL)
SELECT * FROM (SELECT DISTINCT event_date, repo FROM facts)
LEFT JOIN pushes USING (event_date, repo)
LEFT JOIN opened USING (event_date, repo)
LEFT JOIN closed USING (event_date, repo)"""


LINE_OBJECTS = """
SELECT *, if(json_type(object, '$.type') = 'VARCHAR', object ->> '$.type', NULL) AS event_type
FROM (
    SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS object
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS value FROM event_lines))"""

LINE_ENVELOPES = f"""
SELECT *, {event_time("(object ->> '$.created_at')")} AS created_at,
       CASE WHEN json_type(object, '$.actor.login') = 'VARCHAR'
            THEN object ->> '$.actor.login' END AS actor,
       CASE WHEN json_type(object, '$.repo.name') = 'VARCHAR'
            THEN object ->> '$.repo.name' END AS repo,
       CASE WHEN json_type(object, '$.payload') = 'OBJECT' THEN object -> '$.payload' END AS payload
FROM ({LINE_OBJECTS})"""

DATED_READINGS = """
SELECT * EXCLUDE (day_text),
       CASE WHEN day_text NOT LIKE '%-0000' THEN try_strptime(day_text, '%d-%m-%Y')::DATE END
           AS noted_date_dt
FROM (SELECT *, regexp_extract(noted_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AS day_text
      FROM sensor_readings)"""

TEMPERATURE_BAND = f"""
SELECT {percentile("temp", 5)} AS low, {percentile("temp", 95)} AS high FROM sensor_readings"""

PUSH_EVENTS = pushes_sql(VALID_HOUR_EVENTS)

PULL_REQUEST_EVENTS = pull_requests_sql(VALID_HOUR_EVENTS)

USER_ACTIVITY = user_days_sql(STORED_FACTS)

REPOSITORY_STATS = repository_days_sql(STORED_FACTS)

CLEAN_READINGS = f"""
SELECT noted_date_dt, noted_date, temp
FROM ({DATED_READINGS}) JOIN ({TEMPERATURE_BAND}) ON temp BETWEEN low AND high
WHERE out_in = 'In' AND (noted_date IS NULL OR noted_date_dt IS NOT NULL)"""


def extreme_days_sql(readings: str, keys: str = "") -> str:
    """Build the coldest and hottest days query. ``keys`` must be empty or end with a comma."""
    return f"""
WITH readings AS ({readings})
SELECT {keys} noted_date_dt, 'min_temp_day' AS day_type, row_number() OVER (
    PARTITION BY {keys} year(noted_date_dt) ORDER BY min(temp), noted_date_dt)::INT AS place,
    min(temp) AS temp
FROM readings GROUP BY {keys} noted_date_dt QUALIFY place <= 5
UNION ALL
SELECT {keys} noted_date_dt, 'max_temp_day', row_number() OVER (
    PARTITION BY {keys} year(noted_date_dt) ORDER BY max(temp) DESC, noted_date_dt)::INT AS place,
    max(temp)
FROM readings GROUP BY {keys} noted_date_dt QUALIFY place <= 5"""


EXTREME_DAYS = (
    f"SELECT noted_date_dt, day_type FROM ({extreme_days_sql(CLEAN_READINGS)})"
)
