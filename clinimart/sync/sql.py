"""DuckDB reference queries that the tests use as the expected output of the sync jobs."""

from clinimart.marts.sql import CONSULTATION_DATE_EXPR, IS_VALID_COST, IS_SATISFIED

ADHOC_SQL_QUERY = """
    SELECT patient_id, doctor_id, doctor_name,
           count(DISTINCT consultation_id) AS consultation_count, max(loaded_at) AS last_loaded_at
    FROM consultations JOIN doctors d USING (doctor_id)
    WHERE d.dt = '20260413' AND patient_id IS NOT NULL
    GROUP BY ALL ORDER BY consultation_count DESC, patient_id, doctor_id LIMIT 100"""

TABLE_SNAPSHOT_SCAN = """
    SELECT doctor_id, doctor_name, department, consultation_price
    FROM doctors WHERE dt = '20260413' AND is_online"""

TABLE_CENSUS = """
    WITH counts (table_name, row_count) AS (
        SELECT 'consultations', count(*) FROM consultations
        UNION ALL SELECT 'doctors', count(*) FROM doctors
        UNION ALL SELECT 'hospitals', count(*) FROM hospitals
        UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
        UNION ALL SELECT 'device_sessions', count(*) FROM device_sessions
        UNION ALL SELECT 'datasource_usage', count(*) FROM datasource_usage
        UNION ALL SELECT 'metric_samples', count(*) FROM metric_samples
        UNION ALL SELECT 'collection_runs', count(*) FROM collection_runs
    )
    FROM counts UNION ALL SELECT 'total', sum(row_count)::bigint FROM counts"""

# Omit export_id, since its values only need to be unique.
CLIPPED_AUDIT_TEXTS = """
    SELECT left(COLUMNS(*)::varchar, 500)
    FROM (
        SELECT log_id, user_id, action_type, description, user_agent, request_data,
               strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
        FROM audit_logs
    )"""

IMPORT_RELATIONAL_TABLE = """
    SELECT usage_id, datasource_id, duration, success, error_message,
           date_trunc('second', created_at) AS created_at
    FROM datasource_usage WHERE created_at >= '2026-03-01'"""

IMPORT_COERCE_TYPES = f"""
    WITH trimmed AS (
        SELECT * REPLACE (trim(consultation_time, ' ') AS consultation_time),
               try_cast(trim(treatment_cost, ' ') AS decimal(10,2)) AS cost
        FROM consultations
    )
    SELECT consultation_id, {CONSULTATION_DATE_EXPR} AS consultation_date, cost AS treatment_cost,
           trunc(cost)::int AS whole_cost, {IS_SATISFIED} AS is_satisfied,
           interactions <> 0 AS has_interactions, wait_minutes::bigint AS wait_minutes
    FROM trimmed
    WHERE (consultation_time IS NULL OR consultation_date IS NOT NULL)
      AND {IS_VALID_COST} IS NOT FALSE"""
