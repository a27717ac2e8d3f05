"""DuckDB reference queries for the admin console metrics, used to verify the Spark jobs in tests."""

from clinimart.reports.sql import LATEST_SNAPSHOT_CTES

NOW = "timestamp '2026-04-13 20:00:00'"
LOGINS_CTE = f"logins AS (FROM audit_logs WHERE action_type ILIKE '%login%' AND created_at <= {NOW})"

ADMIN_HOME_COUNTERS = f"""WITH {LOGINS_CTE}
    SELECT (SELECT count(*) FROM app_users WHERE NOT is_deleted) AS total_users,
           coalesce(
               (SELECT nullif(count(DISTINCT user_id), 0) FROM logins
                WHERE created_at >= '2026-04-13'),
               (SELECT count(*) FROM app_users
                WHERE NOT is_deleted AND last_login BETWEEN '2026-04-13' AND {NOW})
           ) AS active_today,
           coalesce(
               (SELECT nullif(count(DISTINCT user_id), 0) FROM device_sessions
                WHERE is_active AND (expired_at IS NULL OR expired_at > {NOW})),
               (SELECT count(DISTINCT user_id) FROM logins
                WHERE created_at >= {NOW} - INTERVAL 45 MINUTE)
           ) AS online_users,
           (SELECT count(*) FROM audit_logs WHERE lower(status) IN ('failed', 'error')
            AND created_at BETWEEN {NOW} - INTERVAL 168 HOUR AND {NOW}) AS system_alerts"""

ADMIN_HOME_PAGE = f"""{LATEST_SNAPSHOT_CTES}, {LOGINS_CTE}
    SELECT 'counters' AS section, unnest(range(1, 5)) AS list_position,
           unnest(['total_users', 'active_today', 'online_users', 'system_alerts']) AS label,
           unnest([total_users, active_today, online_users, system_alerts]) AS amount
    FROM ({ADMIN_HOME_COUNTERS})
    UNION ALL
    SELECT 'storage', 1, 'total_records',
           (SELECT count(*) FROM consultations) + (SELECT count(*) FROM doctors)
           + (SELECT count(*) FROM hospitals) + (SELECT count(*) FROM app_users)
           + (SELECT count(*) FROM audit_logs) + (SELECT count(*) FROM device_sessions)
    UNION ALL
    SELECT 'indicators', unnest(range(1, 7)),
           unnest(['total_hospitals', 'total_doctors', 'total_consultations', 'total_diseases',
                   'total_cities', 'total_departments']),
           unnest([count(DISTINCT hospital_id), count(DISTINCT doctor_id), count(*),
                   count(DISTINCT disease_name), count(DISTINCT city), count(DISTINCT department)])
    FROM visits LEFT JOIN staff USING (doctor_id)
    UNION ALL
    SELECT 'consultation_trend', row_number() OVER (ORDER BY day DESC) AS place, day::varchar,
           count(*)
    FROM visits WHERE day IS NOT NULL GROUP BY day QUALIFY place <= 30
    UNION ALL
    SELECT 'login_trend', row_number() OVER (ORDER BY day), day::varchar, count(DISTINCT user_id)
    FROM (SELECT created_at::date AS day, user_id FROM logins)
    WHERE day >= '2026-03-31' AND user_id IS NOT NULL GROUP BY day
    UNION ALL
    SELECT 'top_departments', row_number() OVER (ORDER BY sum(n) DESC, department) AS place,
           department, sum(n)::bigint
    FROM staff WHERE trim(department, ' ') <> '' GROUP BY department QUALIFY place <= 10
    UNION ALL
    SELECT 'top_diseases', row_number() OVER (ORDER BY count(*) DESC, disease_name) AS place,
           disease_name, count(*)
    FROM visits GROUP BY disease_category, disease_name QUALIFY place <= 10"""

ACTIVE_USERS_CHANGE = f"""WITH {LOGINS_CTE}
    SELECT count(DISTINCT user_id) FILTER (created_at::date = '2026-04-13') AS today_active,
           count(DISTINCT user_id) FILTER (created_at::date = '2026-04-12') AS yesterday_active,
           CASE WHEN yesterday_active > 0
                THEN round(10000 * (today_active - yesterday_active) / yesterday_active) / 100
                WHEN today_active > 0 THEN 100 ELSE 0 END AS percentage_change
    FROM logins WHERE lower(action_type) = 'login'"""

LOGIN_ACTIVITY_DAILY = f"""WITH {LOGINS_CTE}
    SELECT created_at::date AS activity_date, count(*) AS login_count,
           count(DISTINCT user_id) AS active_users
    FROM logins WHERE created_at >= '2025-04-14' GROUP BY 1"""

LOGIN_ACTIVITY_BY_PERIOD = f"""WITH {LOGINS_CTE}
    SELECT period, date_trunc(period, created_at)::date AS period_start, count(*) AS login_count,
           count(DISTINCT user_id) AS active_users
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM logins)
    WHERE created_at >= '2026-03-14 20:00:00' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY period_start DESC) <= 30"""

EXACT_ACTIVE_USERS = """
    SELECT period, date_trunc(period, created_at)::date AS period_start, count(*) AS login_count,
           count(DISTINCT user_id) AS active_users
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM audit_logs)
    WHERE action_type ILIKE '%login%' AND user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2"""

AUDIT_FEED = f"""
    WITH feeds AS (
        SELECT 'all' AS feed, * FROM audit_logs
        UNION ALL SELECT 'failed', * FROM audit_logs WHERE lower(status) = 'failed'
    )
    SELECT feed,
           row_number() OVER (PARTITION BY feed ORDER BY created_at DESC, log_id DESC)
               AS list_position,
           log_id, coalesce(nullif(username, ''), '系统') AS username, action_type,
           coalesce(nullif(description, ''), action_type) AS description,
           coalesce(nullif(ip_address, ''), '未知') AS ip_address,
           coalesce(nullif(status, ''), 'info') AS status,
           CASE WHEN age IS NULL THEN '最近' WHEN age >= 1440 THEN (age // 1440) || '天前'
                WHEN age >= 60 THEN (age // 60) || '小时前' ELSE greatest(age, 1) || '分钟前'
           END AS age_label
    FROM (SELECT *, date_sub('minute', created_at, {NOW}) AS age FROM feeds)
    WHERE created_at IS NULL OR created_at <= {NOW} QUALIFY list_position <= 20"""
