"""DuckDB reference queries that the tests use to validate the Spark account jobs."""

LAST_WEEK = "BETWEEN '2026-04-06 20:00:00' AND '2026-04-13 20:00:00'"

ROLE_CTES = """
    listed AS (SELECT DISTINCT user_id, unnest(role_codes) AS role_code FROM app_users),
    held AS (FROM listed JOIN app_roles USING (role_code)),
    grants AS (
        SELECT role_code, entry.code AS permission_code
        FROM (SELECT role_code, unnest(role_permissions) AS entry FROM app_roles)
        WHERE entry.is_active AND entry.code IS NOT NULL
    )"""

USER_SUMMARY = f"""
    SELECT count(*) AS total_users, count(*) FILTER (is_active) AS active_users,
           count(*) FILTER (last_login {LAST_WEEK}) AS recent_logins
    FROM app_users WHERE NOT is_deleted"""

SEARCH_USERS = """
    SELECT CASE WHEN is_superuser THEN 'super' WHEN NOT is_superuser AND is_staff THEN 'staff'
                WHEN NOT is_superuser AND NOT is_staff THEN 'normal' END AS tier,
           row_number() OVER (PARTITION BY tier ORDER BY user_id) AS list_position,
           user_id, username, email, phone, count(*) OVER (PARTITION BY tier) AS total
    FROM app_users
    WHERE NOT is_deleted AND is_active AND tier IS NOT NULL
      AND (username ILIKE '%lan%' OR phone ILIKE '%lan%' OR email ILIKE '%lan%')
    QUALIFY list_position <= 10"""

PRIMARY_ROLES = f"""WITH {ROLE_CTES},
    best AS (
        SELECT user_id, role_code, role_name, count(*) OVER (PARTITION BY user_id) AS role_count
        FROM held
        QUALIFY row_number() OVER (
            PARTITION BY user_id
            ORDER BY list_position(['superadmin', 'admin', 'user', 'guest'], role_code), role_code
        ) = 1
    )
    SELECT user_id, coalesce(role_code, 'guest') AS role_code,
           coalesce(role_name, '访客') AS role_name, coalesce(role_count, 0) AS role_count
    FROM app_users LEFT JOIN best USING (user_id)"""

RECENT_USERS = f"""
    SELECT row_number() OVER (ORDER BY u.date_joined DESC, user_id DESC) AS list_position,
           user_id, username, user_profile.real_name AS real_name, role_code, role_name,
           strftime(date_joined, '%Y-%m-%d %H:%M:%S') AS date_joined, is_active
    FROM app_users u JOIN ({PRIMARY_ROLES}) USING (user_id)
    WHERE NOT is_deleted AND u.date_joined {LAST_WEEK} QUALIFY list_position <= 10"""

MASKED_USER_EXPORT = """
    WITH masks AS (
        SELECT *, [
            if(length(text) > 3, left(text, 3) || repeat('*', length(text) - 3),
               coalesce(repeat('*', length(text)), ''))
            FOR text IN [username, email, phone, last_login_ip, user_profile.real_name]
        ] AS mask
        FROM app_users
    )
    SELECT user_id, mask[1] AS username, mask[2] AS email, mask[3] AS phone,
           mask[4] AS last_login_ip, mask[5] AS real_name, is_active, date_joined
    FROM masks"""

MERGE_LAST_LOGIN = """
    WITH newest AS (
        FROM audit_logs WHERE upper(action_type) = 'LOGIN' AND created_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, log_id DESC) = 1
    )
    SELECT u.user_id, u.username, coalesce(n.created_at, u.last_login) AS last_login,
           if(n.log_id IS NULL, u.last_login_ip, n.ip_address) AS last_login_ip,
           n.log_id IS NOT NULL AS changed
    FROM app_users u
    LEFT JOIN newest n ON n.user_id = u.user_id AND (u.last_login < n.created_at) IS NOT FALSE"""

ENRICH_SESSIONS = """
    SELECT session_id, user_id,
           CASE WHEN forwarded_for <> '' THEN trim(split_part(forwarded_for, ',', 1), ' ')
                ELSE coalesce(nullif(real_ip, ''), peer_ip, '127.0.0.1') END AS client_ip,
           if(client_ip IN ('', '127.0.0.1', 'localhost', '0.0.0.0'), '本地', '未知地区')
               AS login_location,
           CASE WHEN agent = '' THEN 'unknown' WHEN agent LIKE '%Chrome%' THEN 'Chrome'
                WHEN agent LIKE '%Firefox%' THEN 'Firefox' WHEN agent LIKE '%Safari%' THEN 'Safari'
                WHEN agent LIKE '%Edge%' THEN 'Edge' ELSE 'Unknown' END AS browser,
           CASE WHEN agent = '' THEN 'unknown' WHEN agent LIKE '%Windows%' THEN 'Windows'
                WHEN agent LIKE '%Mac%' THEN 'macOS' WHEN agent LIKE '%Linux%' THEN 'Linux'
                WHEN agent LIKE '%Android%' THEN 'Android' WHEN agent LIKE '%iPhone%' THEN 'iOS'
                ELSE 'Unknown' END AS os,
           CASE WHEN agent = '' THEN 'unknown'
                WHEN regexp_matches(agent, 'Mobile|Android|iPhone') THEN 'Mobile'
                ELSE 'Desktop' END AS device_type
    FROM (SELECT *, coalesce(user_agent, '') AS agent FROM device_sessions)"""

SESSIONS_TO_EVICT = """
    SELECT user_id, session_id, last_active_at,
           count(*) OVER (PARTITION BY user_id) AS active_sessions
    FROM device_sessions WHERE is_active
    QUALIFY active_sessions >= 3 AND row_number() OVER (
        PARTITION BY user_id ORDER BY last_active_at NULLS FIRST, session_id) = 1"""

RECENT_DEVICES = """
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY last_active_at DESC, session_id DESC)
               AS list_position,
           session_id, device_fingerprint, last_active_at
    FROM device_sessions WHERE is_active QUALIFY list_position <= 10"""

EFFECTIVE_PERMISSIONS = f"""WITH {ROLE_CTES}
    SELECT user_id, permission_code FROM held JOIN grants USING (role_code)
    UNION
    SELECT user_id, unnest((SELECT list(DISTINCT permission_code) FROM grants))
    FROM app_users WHERE is_superuser"""

PERMISSION_AUDIT = f"""WITH {ROLE_CTES},
    checks AS (
        SELECT user_id,
               coalesce(bool_or(
                   is_superuser OR permission_code IN ('admins:manage', 'admins:view')
               ), false) AS exempt,
               exempt OR bool_or(permission_code = 'sync:execute') IS TRUE AS executes,
               exempt OR bool_or(permission_code = 'sync:view') IS TRUE AS views,
               bool_or(role_code IN ('admin', 'superadmin')) IS TRUE AS role_allowed
        FROM app_users LEFT JOIN held USING (user_id) LEFT JOIN grants USING (role_code)
        GROUP BY user_id
    )
    SELECT user_id, executes AND views AS allowed_all, executes OR views AS allowed_any,
           concat_ws(',', if(executes, NULL, 'sync:execute'), if(views, NULL, 'sync:view'))
               AS missing_codes,
           role_allowed
    FROM checks"""

BACKFILL_ROLES = f"""WITH {ROLE_CTES},
    kept AS (FROM listed WHERE role_code IS NOT NULL),
    chosen AS (
        SELECT user_id,
               CASE WHEN is_superuser AND 'superadmin' IN (SELECT role_code FROM app_roles)
                    THEN 'superadmin' WHEN is_superuser OR is_staff THEN 'admin'
                    WHEN 'user' IN (SELECT role_code FROM app_roles) THEN 'user'
                    ELSE 'guest' END AS role_code
        FROM app_users ANTI JOIN kept USING (user_id)
    )
    SELECT *, false AS added FROM kept
    UNION ALL SELECT *, true FROM chosen SEMI JOIN app_roles USING (role_code)"""

MENU_DESCENDANTS = """
    WITH RECURSIVE below AS (
        SELECT menu_id AS root_id, menu_id, 0 AS depth FROM menus
        UNION ALL
        SELECT b.root_id, m.menu_id, b.depth + 1
        FROM below b JOIN menus m ON m.parent_id = b.menu_id AND m.menu_id <> b.root_id
    )
    FROM below"""

MENU_TREE = """
    WITH RECURSIVE tree AS (
        SELECT menu_id, menu_id AS root_id, 0 AS depth, menu_name AS menu_path
        FROM menus WHERE parent_id IS NULL
        UNION ALL
        SELECT m.menu_id, t.root_id, t.depth + 1, t.menu_path || ' > ' || m.menu_name
        FROM tree t JOIN menus m ON m.parent_id = t.menu_id
    )
    SELECT menu_id, root_id, depth, menu_path,
           row_number() OVER (PARTITION BY parent_id ORDER BY sort_order NULLS FIRST, menu_id)
               AS sibling_position
    FROM menus LEFT JOIN tree USING (menu_id)"""

VISIBLE_MENUS = f"""WITH RECURSIVE {ROLE_CTES},
    active AS (FROM menus WHERE is_active),
    by_role AS (
        SELECT user_id, menu_id
        FROM held JOIN (SELECT menu_id, unnest(role_codes) AS role_code FROM active)
        USING (role_code) WHERE held.is_active
    ),
    starts AS (
        FROM by_role
        UNION ALL
        SELECT user_id, menu_id FROM held JOIN grants USING (role_code)
        JOIN active USING (permission_code) WHERE user_id NOT IN (SELECT user_id FROM by_role)
        UNION ALL
        SELECT user_id, unnest((SELECT list(menu_id) FROM active)) FROM app_users WHERE is_superuser
    ),
    seen AS (
        FROM starts
        UNION
        SELECT s.user_id, p.menu_id
        FROM seen s JOIN active m ON m.menu_id = s.menu_id JOIN active p ON p.menu_id = m.parent_id
    )
    FROM seen"""
