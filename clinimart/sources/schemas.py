"""Schemas of the service's tables. Timestamps are in UTC; ``dt`` is a date in yyyyMMdd format."""

from pyspark.sql.types import StructType

TABLE_COLUMNS = {
    "consultations": """
        consultation_id bigint, doctor_id bigint, patient_id bigint, gender string,
        consultation_time string, consultation_method string, disease_name string,
        disease_category string, interactions int, wait_minutes int, treatment_cost string,
        is_satisfied string, complaint string, loaded_at timestamp_ntz, dt string""",
    "doctors": """
        doctor_id bigint, doctor_name string, doctor_title string, department string,
        hospital_id bigint, consultation_price decimal(10,2), recommendation_star decimal(5,2),
        doctor_response_rate decimal(5,2), is_online boolean, dt string""",
    "hospitals": """
        hospital_id bigint, hospital_name string, hospital_level string, city string,
        province string, bed_count int""",
    "app_users": """
        user_id bigint, username string, email string, phone string, is_active boolean,
        is_staff boolean, is_superuser boolean, is_deleted boolean, last_login timestamp_ntz,
        last_login_ip string, date_joined timestamp_ntz,
        user_profile struct<real_name: string, login_count: int>, role_codes array<string>""",
    "app_roles": """
        role_code string, role_id bigint, role_name string, is_active boolean,
        role_permissions array<struct<code: string, is_active: boolean>>""",
    "menus": """
        menu_id bigint, parent_id bigint, menu_name string, sort_order int,
        permission_code string, is_active boolean, role_codes array<string>""",
    "audit_logs": """
        log_id bigint, user_id bigint, username string, action_type string, description string,
        ip_address string, user_agent string, device_fingerprint string, status string,
        error_message string, request_data string, created_at timestamp_ntz""",
    "device_sessions": """
        session_id bigint, user_id bigint, device_fingerprint string, user_agent string,
        forwarded_for string, real_ip string, peer_ip string, is_active boolean,
        last_active_at timestamp_ntz, expired_at timestamp_ntz, created_at timestamp_ntz""",
    "datasources": """
        datasource_id bigint, source_name string, source_type string, host string,
        database_name string, is_active boolean, is_connected boolean, is_default boolean,
        latency int, updated_at timestamp_ntz""",
    "datasource_usage": """
        usage_id bigint, datasource_id bigint, operation_type string, duration int,
        success boolean, error_message string, created_at timestamp_ntz""",
    "metric_samples": """
        sample_id bigint, entity_kind string, entity_id bigint, sampled_at timestamp_ntz,
        memory_percent double, cpu_usage double, hdfs_percent double, connection_count int,
        active_nodes int, created_at timestamp_ntz""",
    "collection_runs": """
        run_id bigint, task_id bigint, task_name string, datasource_id bigint, status string,
        start_time timestamp_ntz, end_time timestamp_ntz, duration int, total_records int,
        success_records int, failed_records int, error_message string, config_snapshot string,
        triggered_by bigint, created_at timestamp_ntz""",
    "collection_tasks": """
        task_id bigint, task_name string, task_type string, status string, datasource_id bigint,
        target_table string, schedule_cron string, is_active boolean, created_by bigint,
        created_at timestamp_ntz""",
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_COLUMNS[table])
