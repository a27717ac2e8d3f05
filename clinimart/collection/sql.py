"""DuckDB reference queries that the tests use to verify the Spark collection jobs."""

from clinimart.marts.sql import CONSULTATION_DATE_EXPR, IS_VALID_COST, VISITS

NEWEST_FIRST = "ORDER BY created_at DESC NULLS LAST, run_id DESC"

CLEAN_CONSULTATIONS = f"""WITH {VISITS}
    SELECT consultation_id, doctor_id, patient_id, day AS consultation_date, consultation_method,
           coalesce(nullif(disease_category, ''), '未分类') AS disease_category,
           coalesce(nullif(disease_name, ''), '未知疾病') AS disease_name,
           coalesce(interactions, 0) AS interactions, dt
    FROM visits WHERE day IS NOT NULL AND trim(consultation_method, ' ') <> ''"""

COLLECTION_ACCOUNTING = f"""
    WITH checked AS (
        SELECT dt, CASE WHEN ({CONSULTATION_DATE_EXPR}) IS NULL THEN 'bad_time' WHEN doctor_id IS NULL THEN 'no_doctor'
                        WHEN NOT {IS_VALID_COST} THEN 'bad_cost' END AS reason
        FROM consultations
    )
    SELECT dt, count(*) AS total_records, count(*) - count(reason) AS success_records,
           count(reason) AS failed_records, count(*) FILTER (reason = 'bad_time') AS bad_time,
           count(*) FILTER (reason = 'no_doctor') AS no_doctor,
           count(*) FILTER (reason = 'bad_cost') AS bad_cost
    FROM checked GROUP BY dt"""

MERGE_TASK_TOTALS = f"""
    SELECT task_id, first(task_name {NEWEST_FIRST}) AS task_name,
           first(status {NEWEST_FIRST}) AS status, first(run_id {NEWEST_FIRST}) AS last_run_id,
           max(start_time) AS last_run_at, count(*) AS run_count,
           coalesce(sum(COLUMNS('_records$')) FILTER (r.status = 'completed'), 0)::bigint
    FROM collection_runs r GROUP BY task_id"""

TASK_SUMMARY = f"""
    WITH tasks AS (
        SELECT first(status {NEWEST_FIRST}) AS state,
               first(duration {NEWEST_FIRST}) FILTER (status = 'completed') AS took
        FROM collection_runs GROUP BY task_id
    )
    SELECT count(*) AS total_tasks, count(*) FILTER (state = 'running') AS running_tasks,
           count(*) FILTER (state = 'completed') AS success_tasks,
           count(*) FILTER (state = 'failed') AS failed_tasks,
           coalesce(round(10000 * success_tasks / nullif(count(*), 0)) / 100, 0) AS success_rate,
           coalesce(round(avg(100 * took::bigint) FILTER (took > 0)) / 100, 0) AS avg_duration
    FROM tasks"""

DAILY_RUN_COUNTS = """
    SELECT run_date, strftime(run_date, '%m-%d') AS day_label, count(run_id) AS run_count
    FROM (SELECT date '2026-04-06' + range::int AS run_date FROM range(7))
    LEFT JOIN collection_runs ON start_time::date = run_date
    GROUP BY run_date"""

RUN_DETAILS = f"""
    SELECT run_id, task_id, task_name, status, start_time, duration, total_records, source_name,
           source_type, username AS triggered_by_name,
           row_number() OVER (PARTITION BY task_id {NEWEST_FIRST}) = 1 AS is_latest
    FROM collection_runs LEFT JOIN datasources USING (datasource_id)
    LEFT JOIN app_users ON user_id = triggered_by"""

LATEST_TASK_RUNS = f"""
    FROM collection_runs QUALIFY row_number() OVER (PARTITION BY task_id {NEWEST_FIRST}) = 1"""

RECENT_FAILED_RUNS = f"""
    SELECT *, row_number() OVER ({NEWEST_FIRST}) AS list_position
    FROM collection_runs WHERE status = 'failed' QUALIFY list_position <= 100"""

TASKS_WITH_RUNS = f"""
    SELECT t.*, count(run_id) AS run_count, max(run_id) FILTER (is_newest) AS last_run_id,
           max(r.status) FILTER (is_newest) AS last_run_status
    FROM collection_tasks t LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY task_id {NEWEST_FIRST}) = 1 AS is_newest
        FROM collection_runs
    ) r USING (task_id)
    GROUP BY ALL"""

REGISTERED_TASK_SUMMARY = f"""
    SELECT task_type, count(*) AS total_tasks, count(*) FILTER (is_active) AS active_tasks,
           count(*) FILTER (run_count = 0) AS never_ran,
           count(*) FILTER (status <> last_run_status) AS out_of_step
    FROM ({TASKS_WITH_RUNS}) GROUP BY task_type"""

TASK_LIST = f"""
    SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, task_id DESC) AS list_position
    FROM ({TASKS_WITH_RUNS}) QUALIFY list_position <= 100"""
