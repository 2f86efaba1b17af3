"""What each report returns, as DuckDB SQL that the tests compare it with.

The SQL takes the obvious way, with range joins and whole-key windows, where the reports do not.
"""

from tallyhouse.plans import duckdb_sql as plans
from tallyhouse.plans.duckdb_sql import percentile

_ACTIVITY = f"""(
SELECT *, created_at::DATE AS event_date, date_trunc('week', created_at)::DATE AS week_start
FROM ({plans.STORED_FACTS}))"""

_STATE_CHANGES = """(
SELECT *, created_at::DATE AS event_date FROM stored_pull_requests
WHERE pr_number IS NOT NULL AND action IN ('opened', 'closed', 'reopened'))"""

_ROOM_READINGS = f"""(
SELECT * FROM ({plans.DATED_READINGS})
WHERE room_id IS NOT NULL AND temp IS NOT NULL AND noted_date_dt IS NOT NULL
  AND out_in IN ('In', 'Out'))"""

_INDOOR_DAYS = f"""(
SELECT room_id, noted_date_dt, count(*) AS readings, {percentile("temp", 50)} AS temp
FROM {_ROOM_READINGS} WHERE out_in = 'In' GROUP BY ALL)"""


def _seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


MONTHLY_USER_ROLLUP = """
SELECT date_trunc('month', event_date)::DATE AS month_start, actor, count(*) AS active_days,
       sum(push_count)::BIGINT AS push_count, sum(pr_count)::BIGINT AS pr_count,
       sum(total_commits)::BIGINT AS total_commits, max(last_activity) AS last_activity,
       first(event_date ORDER BY coalesce(days.push_count, 0)::BIGINT + coalesce(days.pr_count, 0)
             DESC, event_date) AS busiest_day
FROM published_user_days AS days GROUP BY 1, 2"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (SELECT DISTINCT actor, event_date AS day FROM {_ACTIVITY})
SELECT event_date, count(DISTINCT actor) FILTER (day = event_date) AS active_1d,
       count(DISTINCT actor) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT actor) AS active_28d
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date GROUP BY ALL"""

WEEKLY_RETENTION = f"""
WITH members AS (SELECT actor, min(week_start) AS cohort_week FROM {_ACTIVITY} GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(DISTINCT actor) AS active_actors, count(DISTINCT actor) / cohort_size AS retention
FROM {_ACTIVITY} JOIN members USING (actor) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH weeks AS (
    SELECT DISTINCT actor, week_start, min(week_start) OVER (PARTITION BY actor) AS first_week
    FROM {_ACTIVITY})
SELECT week_start, count(*) FILTER (week_start = first_week) AS new,
       count(first_week) FILTER (was_active) AS retained,
       count(first_week) - new - retained AS returned, count(was_active) - retained AS lost
FROM weeks FULL JOIN (SELECT actor, week_start + 7 AS week_start, true AS was_active FROM weeks)
     USING (actor, week_start)
GROUP BY 1 HAVING week_start <= (SELECT max(week_start) FROM weeks)"""

ACTIVITY_STREAKS = f"""
WITH days AS (SELECT DISTINCT actor, event_date FROM {_ACTIVITY}),
runs AS (
    SELECT actor, min(event_date) AS first_day, max(event_date) AS last_day, count(*) AS length
    FROM (SELECT *, event_date - (row_number() OVER (PARTITION BY actor ORDER BY event_date))::INT
                 AS run FROM days)
    GROUP BY actor, run)
SELECT actor, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       max(if(last_day = (SELECT max(event_date) FROM days), length, 0)) AS current_days
FROM runs GROUP BY actor"""

WORK_SESSIONS = f"""
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY actor ORDER BY created_at)
              + INTERVAL 30 MINUTE AS starts
    FROM {_ACTIVITY}),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY actor ORDER BY created_at) AS number
    FROM marked)
SELECT actor, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(*) FILTER (event_type = 'PullRequestEvent') AS pr_events,
       coalesce(sum(commit_count), 0)::BIGINT AS commits, count(DISTINCT repo) AS repos
FROM numbered GROUP BY actor, number"""

PUSH_BURSTS = """
WITH windows AS (
    SELECT starts.actor, peak_start, count(*) AS peak_pushes, count(DISTINCT repo) AS peak_repos
    FROM (SELECT DISTINCT actor, created_at AS peak_start FROM stored_pushes) AS starts
    JOIN stored_pushes AS pushes ON starts.actor = pushes.actor
         AND created_at >= peak_start AND created_at < peak_start + INTERVAL 60 MINUTE
    GROUP BY ALL)
SELECT actor, total_pushes, peak_pushes, peak_start, peak_repos
FROM windows JOIN (SELECT actor, count(*) AS total_pushes FROM stored_pushes GROUP BY ALL)
     USING (actor)
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY peak_pushes DESC, peak_start) = 1"""

PULL_REQUEST_LIFECYCLE = f"""
SELECT repo, pr_number,
       min(created_at) FILTER (action = 'opened') AS opened_at,
       first(actor ORDER BY created_at, actor) FILTER (action = 'opened') AS opened_by,
       min(created_at) FILTER (action = 'closed') AS closed_at,
       first(actor ORDER BY created_at, actor) FILTER (action = 'closed') AS closed_by,
       if(closed_at >= opened_at, {_seconds_between("opened_at", "closed_at")}, NULL) AS seconds_to_close,
       count(*) FILTER (action = 'reopened') AS reopenings,
       if(last(action ORDER BY created_at, actor) = 'closed', 'closed', 'open') AS state
FROM {_STATE_CHANGES} GROUP BY repo, pr_number"""

PULL_REQUEST_SURVIVAL = f"""
WITH lives AS (
    SELECT min(created_at) FILTER (action = 'opened') AS opened_at,
           min(created_at) FILTER (stays_closed) AS closed_at
    FROM (SELECT *, bool_and(action = 'closed') OVER (
              PARTITION BY repo, pr_number ORDER BY created_at DESC, actor DESC) AS stays_closed
          FROM {_STATE_CHANGES})
    GROUP BY repo, pr_number),
watched AS (
    SELECT closed_at, {_seconds_between("opened_at", "until")} // 86400 AS days
    FROM (SELECT *, coalesce(closed_at, (SELECT max(created_at) FROM stored_pull_requests)) AS until
          FROM lives)
    WHERE until >= opened_at)
SELECT days_open, count(*) AS waiting, count(closed_at) FILTER (days = days_open) AS closed,
       product(1 - closed / waiting) OVER (ORDER BY days_open) AS still_open
FROM (SELECT DISTINCT days AS days_open FROM watched) JOIN watched ON days >= days_open
GROUP BY days_open"""

OPEN_PULL_REQUEST_BACKLOG = f"""
WITH states AS (
    SELECT days.repo, days.event_date, pr_number,
           last(action ORDER BY created_at, actor) AS today,
           last(action ORDER BY created_at, actor) FILTER (changes.event_date < days.event_date)
               AS yesterday
    FROM (SELECT DISTINCT repo, event_date FROM {_STATE_CHANGES}) AS days
    JOIN {_STATE_CHANGES} AS changes
         ON days.repo = changes.repo AND changes.event_date <= days.event_date
    GROUP BY ALL)
SELECT repo, event_date, count(*) FILTER (today <> 'closed') AS open_count,
       open_count - count(*) FILTER (yesterday <> 'closed') AS net_change
FROM states GROUP BY repo, event_date"""

LAST_PUSH_BEFORE_OPENING = f"""
SELECT opening.created_at, opening.actor, opening.repo, pr_number, push.created_at AS pushed_at,
       push.actor AS pushed_by, ref,
       {_seconds_between("push.created_at", "opening.created_at")} AS seconds_since_push
FROM (FROM stored_pull_requests WHERE action = 'opened') AS opening
ASOF LEFT JOIN (
    FROM stored_pushes QUALIFY actor = min(actor) OVER (PARTITION BY repo, created_at)) AS push
    ON opening.repo = push.repo AND opening.created_at >= push.created_at"""

PUSHES_WHILE_OPEN = """
WITH openings AS (
    SELECT repo, pr_number, min(created_at) AS opened_at FROM stored_pull_requests
    WHERE action = 'opened' AND pr_number IS NOT NULL GROUP BY ALL),
waits AS (
    SELECT *, (SELECT min(created_at) FROM stored_pull_requests AS other
               WHERE other.repo = openings.repo AND other.pr_number = openings.pr_number
                 AND action = 'closed' AND created_at >= opened_at) AS closed_at
    FROM openings)
SELECT waits.*, count(created_at) AS pushes, coalesce(sum(commit_count), 0)::BIGINT AS commits
FROM waits LEFT JOIN stored_pushes AS push ON waits.repo = push.repo
     AND created_at >= opened_at AND created_at < coalesce(closed_at, 'infinity')
GROUP BY ALL"""

NEW_CONTRIBUTORS_DAILY = """
WITH firsts AS (
    SELECT repo, actor, min(created_at)::DATE AS first_day FROM stored_pushes GROUP BY ALL),
days AS (
    SELECT repo, created_at::DATE AS event_date, count(DISTINCT actor) AS contributors
    FROM stored_pushes GROUP BY ALL)
SELECT days.*, count(*) FILTER (first_day = event_date) AS new_contributors,
       count(*) FILTER (first_day <= event_date) AS contributors_to_date
FROM days JOIN firsts USING (repo) GROUP BY ALL"""

TOP_REPOSITORIES_PER_DAY = """
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY total_commits DESC, repo)::INT AS place,
       repo, total_commits, total_pushes, unique_contributors
FROM (SELECT created_at::DATE AS event_date, repo,
             sum(coalesce(commit_count, 0))::BIGINT AS total_commits, count(*) AS total_pushes,
             count(DISTINCT actor) AS unique_contributors
      FROM stored_pushes GROUP BY ALL)
QUALIFY place <= 5"""

TRENDING_REPOSITORIES = f"""
WITH weeks AS (
    SELECT week_start, repo, count(DISTINCT actor) AS actors FROM {_ACTIVITY} GROUP BY ALL),
gains AS (
    SELECT weeks.*, coalesce(earlier.actors, 0) AS previous_actors,
           weeks.actors - previous_actors AS gain
    FROM weeks LEFT JOIN weeks AS earlier
         ON weeks.repo = earlier.repo AND earlier.week_start = weeks.week_start - 7)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, repo)::INT AS place,
       repo, actors, previous_actors, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10"""

OWNER_MONTHLY_STATS = """
SELECT month_start,
       CASE grouping(owner, repo) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'site' END AS scope,
       owner, repo, count(*) AS pushes, sum(commit_count)::BIGINT AS commits,
       count(DISTINCT actor) AS contributors, count(DISTINCT repo) AS repos
FROM (SELECT *, date_trunc('month', created_at)::DATE AS month_start,
             split_part(repo, '/', 1) AS owner FROM stored_pushes)
GROUP BY month_start, ROLLUP (owner, repo)"""

BRANCH_ACTIVITY = """
SELECT *, kind = 'branch'
          AND row_number() OVER (PARTITION BY repo, kind ORDER BY pushes DESC, ref) = 1 AS is_main
FROM (
    SELECT repo, ref,
           CASE WHEN ref = '' THEN 'unknown' WHEN starts_with(ref, 'refs/tags/') THEN 'tag'
                ELSE 'branch' END AS kind,
           count(*) AS pushes, sum(commit_count)::BIGINT AS commits,
           count(DISTINCT actor) AS contributors, max(created_at) AS last_push
    FROM (SELECT * REPLACE (coalesce(ref, '') AS ref) FROM stored_pushes) GROUP BY ALL)"""

CONTRIBUTOR_CONCENTRATION = """
WITH ranked AS (
    SELECT *, row_number() OVER leading_first AS place, sum(n) OVER leading_first AS so_far,
           sum(n) OVER (PARTITION BY repo) AS total
    FROM (SELECT repo, actor, count(*) AS n FROM stored_pushes GROUP BY ALL)
    WINDOW leading_first AS (PARTITION BY repo ORDER BY n DESC, actor))
SELECT repo, sum(n)::BIGINT AS pushes, count(*) AS contributors, arg_min(actor, place) AS top_actor,
       max(n) / sum(n) AS top_share, min(place) FILTER (2 * so_far >= total) AS actors_for_half
FROM ranked GROUP BY repo"""

CONTRIBUTION_FUNNEL = f"""
WITH watched AS (
    SELECT *, min(created_at) FILTER (event_type = 'WatchEvent')
              OVER (PARTITION BY repo, actor) AS watch
    FROM ({plans.EVENTS}) WHERE actor IS NOT NULL AND repo IS NOT NULL),
forked AS (
    SELECT *, min(created_at) FILTER (event_type = 'ForkEvent' AND created_at >= watch)
              OVER (PARTITION BY repo, actor) AS fork
    FROM watched WHERE watch IS NOT NULL),
journeys AS (
    SELECT repo, watch, fork, min(created_at) FILTER (
               event_type = 'PullRequestEvent' AND action = 'opened' AND created_at >= fork
           ) AS opening
    FROM forked GROUP BY repo, actor, watch, fork)
SELECT repo, count(watch) AS watchers, count(fork) AS forkers, count(opening) AS openers,
       {percentile(_seconds_between("watch", "opening"), 50)} AS median_seconds
FROM journeys GROUP BY repo"""

TRIMMED_PUSH_SIZES = f"""
WITH sizes AS (SELECT repo, commit_count AS size FROM stored_pushes WHERE commit_count IS NOT NULL),
bands AS (
    SELECT repo, {percentile("size", 5)} AS low, {percentile("size", 95)} AS high
    FROM sizes GROUP BY repo)
SELECT repo, count(*) AS pushes, low, high, count(*) FILTER (size BETWEEN low AND high) AS kept,
       avg(size) FILTER (size BETWEEN low AND high) AS trimmed_mean, avg(size) AS plain_mean
FROM sizes JOIN bands USING (repo) GROUP BY repo, low, high"""

PUSH_GAP_PERCENTILES = f"""
WITH all_gaps AS (
    SELECT {_seconds_between("lag(created_at) OVER (PARTITION BY repo ORDER BY created_at)", "created_at")}
           AS gap_seconds
    FROM stored_pushes),
ranked AS (
    SELECT gap_seconds, row_number() OVER (ORDER BY gap_seconds) AS place, count(*) OVER () AS gaps
    FROM all_gaps WHERE gap_seconds IS NOT NULL)
SELECT percentile, gap_seconds, gaps
FROM ranked JOIN (SELECT unnest([5, 25, 50, 75, 95, 99]) AS percentile)
     ON place = (gaps * percentile + 99) // 100"""

DISTINCT_COMMITS = f"""
WITH listed AS (
    SELECT repo, seq, created_at, actor, unnest(commits) AS item,
           generate_subscripts(commits, 1) AS place
    FROM ({plans.TIMED_EVENTS}) WHERE event_type = 'PushEvent' AND repo IS NOT NULL)
SELECT repo, item.sha AS sha, count(DISTINCT seq) OVER (PARTITION BY repo, item.sha) AS listings,
       created_at AS first_pushed_at, actor AS first_pushed_by, item.author AS author,
       item.message AS message
FROM listed WHERE item.sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo, item.sha ORDER BY created_at, seq, place) = 1"""

ROOM_EXTREME_DAYS = plans.extreme_days_sql(
    f"""
    FROM {_ROOM_READINGS}
    JOIN (SELECT room_id, {percentile("temp", 5)} AS low, {percentile("temp", 95)} AS high
          FROM sensor_readings GROUP BY room_id) USING (room_id)
    WHERE out_in = 'In' AND temp BETWEEN low AND high""",
    keys="room_id,",
)

INDOOR_OUTDOOR_GAP = f"""
SELECT room_id, noted_date_dt, count(indoor) AS indoor_readings, count(outdoor) AS outdoor_readings,
       {percentile("indoor", 50)} AS indoor_median, {percentile("outdoor", 50)} AS outdoor_median,
       indoor_median::BIGINT - outdoor_median AS gap
FROM (SELECT *, if(out_in = 'In', temp, NULL) AS indoor, if(out_in = 'Out', temp, NULL) AS outdoor
      FROM {_ROOM_READINGS})
GROUP BY room_id, noted_date_dt"""

ROOM_INSULATION = f"""
SELECT room_id, count(*) AS days, avg(gap) AS mean_gap,
       covar_pop(indoor_median, outdoor_median) / nullif(var_pop(outdoor_median), 0) AS coupling
FROM ({INDOOR_OUTDOOR_GAP}) WHERE gap IS NOT NULL GROUP BY room_id"""

WARM_SPELLS = f"""
WITH days AS {_INDOOR_DAYS},
warm AS (
    SELECT *, noted_date_dt - (row_number() OVER (PARTITION BY room_id ORDER BY noted_date_dt))::INT
              AS run
    FROM days
    JOIN (SELECT room_id, {percentile("temp", 75)} AS threshold FROM days GROUP BY room_id)
         USING (room_id)
    WHERE temp > threshold)
SELECT room_id, min(noted_date_dt) AS first_day, max(noted_date_dt) AS last_day,
       count(*)::INT AS day_count, max(temp) AS peak, threshold
FROM warm GROUP BY room_id, threshold, run HAVING day_count >= 3"""

SENSOR_OUTAGES = f"""
WITH times AS (
    SELECT DISTINCT room_id, noted_date_dt + try_cast(regexp_extract(
        noted_date, '^[0-9]+-[0-9]+-[0-9]{{4}} (([01][0-9]|2[0-3]):[0-5][0-9])', 1) AS TIME) AS seen
    FROM ({plans.DATED_READINGS}) WHERE room_id IS NOT NULL AND temp IS NOT NULL)
SELECT room_id, seen AS last_seen,
       lead(seen) OVER (PARTITION BY room_id ORDER BY seen) AS next_seen,
       date_diff('minute', last_seen, next_seen) AS gap_minutes
FROM times WHERE seen IS NOT NULL QUALIFY gap_minutes > 48 * 60"""

FILL_DAILY_TEMPERATURES = f"""
WITH days AS {_INDOOR_DAYS},
calendar AS (
    SELECT room_id, unnest(
        generate_series(min(noted_date_dt), max(noted_date_dt), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY room_id)
SELECT calendar.room_id, day AS noted_date_dt, if(day = a.noted_date_dt, a.readings, 0) AS readings,
       if(day = a.noted_date_dt, a.temp, a.temp + (b.temp::DOUBLE - a.temp)
          * (day - a.noted_date_dt) / (b.noted_date_dt - a.noted_date_dt)) AS temp
FROM calendar
ASOF JOIN days AS a ON calendar.room_id = a.room_id AND day >= a.noted_date_dt
ASOF JOIN days AS b ON calendar.room_id = b.room_id AND day <= b.noted_date_dt"""

TEMPERATURE_ANOMALIES = f"""
WITH used AS (SELECT *, date_trunc('month', noted_date_dt) AS month FROM {_ROOM_READINGS}),
distances AS (
    SELECT *, abs(temp::BIGINT - typical) AS distance
    FROM used JOIN (SELECT room_id, out_in, month, {percentile("temp", 50)} AS typical
                    FROM used GROUP BY ALL) USING (room_id, out_in, month))
SELECT reading_id, room_id, noted_date, out_in, temp, typical, spread
FROM distances JOIN (SELECT room_id, out_in, month, {percentile("distance", 50)} AS spread
                     FROM distances GROUP BY ALL) USING (room_id, out_in, month)
WHERE distance > 5 * greatest(spread, 1)"""
