"""DuckDB reference queries for the login security rules, used in tests to verify the Spark jobs."""

COUNTED_REQUESTS = """
    SELECT log_id, ip_address, created_at,
           count(*) OVER (
               PARTITION BY ip_address ORDER BY epoch_us(created_at)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
           ) AS request_count
    FROM audit_logs WHERE created_at IS NOT NULL AND ip_address <> ''"""

LOGIN_RATE_VIOLATIONS = f"""
    SELECT *, request_count > 10 AS rejected
    FROM ({COUNTED_REQUESTS} AND upper(action_type) = 'LOGIN' AND user_id IS NULL)"""

REQUEST_RATE_VIOLATIONS = f"{COUNTED_REQUESTS} QUALIFY request_count > 100"

# Recursive CTE that replays each account's login outcomes one row at a time.
REPLAYED_OUTCOMES = """
    WITH RECURSIVE outcomes AS MATERIALIZED (
        SELECT log_id, username, ip_address, created_at, upper(action_type) <> 'LOGIN' AS failed,
               row_number() OVER (PARTITION BY username ORDER BY created_at, log_id) AS turn
        FROM audit_logs
        WHERE created_at IS NOT NULL AND username <> ''
          AND (upper(action_type) = 'LOGIN_FAILED'
               OR upper(action_type) = 'LOGIN' AND user_id IS NOT NULL)
    ),
    steps AS (
        SELECT DISTINCT username, 0::bigint AS turn, false AS blocked, 0 AS attempts,
               NULL::timestamp AS first_failure_at, NULL::timestamp AS locked_until
        FROM outcomes
        UNION ALL
        SELECT o.username, o.turn, (o.created_at < s.locked_until) IS TRUE AS in_lock,
               CASE WHEN in_lock THEN 5 WHEN NOT o.failed THEN 0
                    WHEN s.attempts BETWEEN 1 AND 4
                     AND o.created_at < s.first_failure_at + INTERVAL 300 SECOND
                    THEN s.attempts + 1 ELSE 1 END AS reached,
               if(reached = 1, o.created_at, s.first_failure_at),
               CASE WHEN in_lock THEN s.locked_until
                    WHEN reached = 5 THEN o.created_at + INTERVAL 900 SECOND END
        FROM steps s JOIN outcomes o ON o.username = s.username AND o.turn = s.turn + 1
    )"""

LOGIN_ATTEMPT_REPLAY = f"""{REPLAYED_OUTCOMES}
    SELECT log_id, username,
           CASE WHEN blocked THEN 'blocked' WHEN attempts = 5 THEN 'locked'
                WHEN failed THEN 'failed' ELSE 'ok' END AS verdict,
           attempts,
           CASE WHEN blocked THEN ceil((epoch_us(locked_until) - epoch_us(created_at)) / 1e6)
                WHEN failed THEN 2 ** attempts ELSE 0 END::int AS retry_delay,
           locked_until
    FROM outcomes JOIN steps USING (username, turn)"""

LOGIN_LOCKOUTS = f"""{REPLAYED_OUTCOMES}
    SELECT log_id, username, ip_address, first_failure_at, created_at AS locked_at, locked_until
    FROM outcomes JOIN steps USING (username, turn) WHERE attempts = 5 AND NOT blocked"""
