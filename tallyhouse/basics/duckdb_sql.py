"""DuckDB reference queries that the tests use to verify each pipeline step."""

from tallyhouse.plans import duckdb_sql as plans

DOCUMENT_ENVELOPES = """
SELECT seq, type AS event_type, created_at, actor.login AS actor, repo.name AS repo
FROM event_history"""

EVENT_TIMES = f"""
SELECT seq, created_at, {plans.event_time("created_at")} AS event_time FROM event_history"""

PUSHED_REFS = """
SELECT seq, coalesce(payload.ref, '') AS ref FROM event_history WHERE type = 'PushEvent'"""

BRANCH_NAMES = """
SELECT DISTINCT payload.ref AS ref, coalesce(replace(payload.ref, 'refs/heads/', ''), '') AS branch
FROM event_history"""

PUSH_SIZES = (
    f"SELECT seq, commit_count FROM ({plans.EVENTS}) WHERE event_type = 'PushEvent'"
)

FLAT_PULL_REQUESTS = f"""
SELECT seq, created_at, actor, repo, pr_number, action FROM ({plans.EVENTS})
WHERE event_type = 'PullRequestEvent'"""

BROKEN_EVENTS = f"""
SELECT seq, event_type, hour_start FROM ({plans.TIMED_EVENTS})
WHERE broken AND created_at >= '2015-01-01'"""

WINNING_DOCUMENTS = f"""
SELECT event_type, created_at, actor, repo, seq, event_id FROM ({plans.VALID_EVENTS})
QUALIFY seq = max(seq) OVER (PARTITION BY event_type, created_at, actor, repo)"""

EVENTS_BY_TIME = f"""
SELECT seq, event_type, created_at, actor, repo FROM ({plans.VALID_EVENTS})
ORDER BY created_at, seq"""

UNTOUCHED_PUSHES = f"""
FROM stored_pushes
ANTI JOIN ({plans.pushes_sql(plans.VALID_EVENTS)}) USING (created_at, actor, repo)"""

CHECKED_PUSHES = "FROM stored_pushes"

LOADED_INTERVALS = """
SELECT DISTINCT strftime(created_at, '%Y-%m-%dT%H:00:00Z') AS interval_start,
       strftime(created_at + INTERVAL 1 HOUR, '%Y-%m-%dT%H:00:00Z') AS interval_end,
       strftime(created_at, '%Y_%m_%d') AS partition_suffix
FROM stored_pushes"""

PUSHES_ON_DAYS = (
    "FROM stored_pushes WHERE created_at >= '2015-02-01' AND created_at < '2015-03-01'"
)

PUSH_REPORT_DATES = """
SELECT created_at, actor, repo, created_at::DATE AS event_date FROM stored_pushes"""

PULL_REQUEST_TABLE_ROWS = """
SELECT *, NULL::BIGINT AS seq, created_at::DATE AS event_date FROM stored_pull_requests"""

STACKED_ACTIVITY = f"""
SELECT created_at, actor, repo, ref, commit_count, event_type = 'PushEvent' AS is_push, pr_number,
       action, created_at::DATE AS event_date
FROM ({plans.STORED_FACTS})"""

TAGGED_FACTS = plans.STORED_FACTS

OPENING_AND_CLOSING_NUMBERS = """
SELECT created_at, actor, repo, CASE action WHEN 'opened' THEN pr_number END AS opened_number,
       CASE action WHEN 'closed' THEN pr_number END AS closed_number
FROM stored_pull_requests"""

PUSHES_PER_ACTOR = "SELECT actor, count(*) AS pushes FROM stored_pushes GROUP BY actor"

COMMITS_PER_REPOSITORY = """
SELECT repo, sum(commit_count)::BIGINT AS commits FROM stored_pushes GROUP BY repo"""

PUSHERS_PER_REPOSITORY = """
SELECT repo, count(DISTINCT actor) AS pushers FROM stored_pushes GROUP BY repo"""

OPENINGS_AND_CLOSINGS = """
SELECT repo, nullif(count(*) FILTER (action = 'opened'), 0) AS opened,
       nullif(count(*) FILTER (action = 'closed'), 0) AS closed
FROM stored_pull_requests GROUP BY repo"""

LATEST_CLOSINGS = """
SELECT repo, max(pr_number) FILTER (action = 'closed') AS highest_number,
       max(created_at) FILTER (action = 'closed') AS latest_at
FROM stored_pull_requests GROUP BY repo"""

_USER_SUMS = """
sum(push_count)::BIGINT AS push_count, sum(pr_count)::BIGINT AS pr_count,
sum(total_commits)::BIGINT AS total_commits"""

LIFETIME_USER_TOTALS = f"""
SELECT actor, {_USER_SUMS}, max(last_activity) AS last_activity
FROM ({plans.USER_ACTIVITY}) GROUP BY actor"""

LARGEST_PUSHES = """
SELECT *, row_number() OVER (
    PARTITION BY repo ORDER BY commit_count DESC NULLS LAST, created_at, actor)::INT AS place
FROM stored_pushes QUALIFY place <= 3"""

INDOOR_READINGS = "FROM sensor_readings WHERE out_in = 'In'"

READING_DAYS = plans.DATED_READINGS

READINGS_PER_YEAR = f"""
SELECT year(noted_date_dt)::INT AS year, count(*) AS readings FROM ({READING_DAYS}) GROUP BY ALL"""

TEMPERATURE_BAND = plans.TEMPERATURE_BAND

READINGS_WITH_BAND = f"""
WITH band AS ({TEMPERATURE_BAND})
SELECT *, (SELECT low FROM band) AS low, (SELECT high FROM band) AS high FROM sensor_readings"""

READINGS_IN_BAND = f"""
SELECT * EXCLUDE (low, high) FROM ({READINGS_WITH_BAND}) WHERE temp BETWEEN low AND high"""

DAILY_TEMPERATURE_RANGES = f"""
SELECT noted_date_dt, min(temp) AS min_temp, max(temp) AS max_temp
FROM ({plans.CLEAN_READINGS}) GROUP BY ALL"""

DAYS_BY_COLD = f"""
SELECT *, row_number() OVER (
    PARTITION BY year(noted_date_dt) ORDER BY min_temp, noted_date_dt)::INT AS place
FROM ({DAILY_TEMPERATURE_RANGES})"""

DAYS_BY_HEAT = f"""
SELECT *, row_number() OVER (
    PARTITION BY year(noted_date_dt) ORDER BY max_temp DESC, noted_date_dt)::INT AS place
FROM ({DAILY_TEMPERATURE_RANGES})"""

YEARLY_TEMPERATURE_SWINGS = f"""
SELECT year(noted_date_dt)::INT AS year, count(*) AS days,
       max(max_temp::BIGINT - min_temp) AS widest_swing
FROM ({DAILY_TEMPERATURE_RANGES}) GROUP BY ALL"""

NEW_PUSH_TABLE = "SELECT *, created_at::DATE AS event_date FROM stored_pushes"

PULL_REQUESTS_BY_TABLE_NAME = "FROM stored_pull_requests"

USER_MART_PARTITIONS = (
    "SELECT event_date, count(*) AS users FROM published_user_days GROUP BY ALL"
)

UPSERTED_PUSHES = plans.upsert_sql(
    "stored_pushes", plans.pushes_sql(plans.VALID_EVENTS)
)

STAGED_DAILY_TOTALS = f"""
SELECT event_date, {_USER_SUMS} FROM ({plans.USER_ACTIVITY}) GROUP BY event_date"""

REPUBLISHED_USER_DAYS = plans.USER_ACTIVITY

REFRESHED_READING_QUARANTINE = f"""
SELECT * EXCLUDE (noted_date_dt, low, high)
FROM ({READING_DAYS}) JOIN ({TEMPERATURE_BAND}) ON temp BETWEEN low AND high
WHERE out_in = 'In' AND noted_date IS NOT NULL AND noted_date_dt IS NULL"""

HOURLY_LOAD_LOG = f"""
SELECT event_type, hour_start, count(*) AS documents, count(*) FILTER (events.broken) AS broken,
       if(bool_or(events.broken), 'failed', 'loaded') AS status
FROM ({plans.TIMED_EVENTS}) AS events WHERE created_at >= '2015-01-01' GROUP BY 1, 2"""

STREAMED_FACTS = plans.facts_sql(plans.VALID_EVENTS)
