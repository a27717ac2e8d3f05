"""Small tables full of edge cases: nulls, ties, boundary values, cycles and unusual strings.

All names, addresses, complaints and malformed values are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from clinimart.defaults import NOW

LARGE_ID_BASE = 2**40
FLAGS = (True, True, False, None)
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = (None, "", " ", "\t", "a", "A", " a ", "～", "\U0001f600")
LONG_TEXTS = (
    'say "hi", then\r\nleave\\',
    "x\ny\rz",
    "\U0001f600" * 600,
    '""',
    "\\N",
    "null",
)
ROLE_CODES = (
    "superadmin",
    "admin",
    "user",
    "guest",
    "Admin",
    "team_a",
    "team_b",
    "team_c",
    "",
)
PERMISSIONS = (
    "sync:view",
    "sync:execute",
    "admins:view",
    "SYNC:VIEW",
    "team_a",
    "",
    None,
)
USER_AGENTS = (
    None,
    "",
    " ",
    "Edge Chrome Windows",
    "iPhone Mac Safari",
    "Linux Android",
    "firefox",
)
IP_ADDRESSES = (
    None,
    "",
    " ",
    "192.0.2.1",
    "192.0.2.1",
    "192.0.2.1",
    "localhost",
    "0.0.0.0",
)
FINGERPRINTS = (None, "", "fp1", "fp1", "fp1", "fp2", "fp2", "FP1")
DOCTOR_IDS = [LARGE_ID_BASE + i for i in range(40)]
HOSPITAL_IDS = [-3, 0, *range(LARGE_ID_BASE, LARGE_ID_BASE + 22)]
USER_IDS = [0, *range(LARGE_ID_BASE, LARGE_ID_BASE + 59)]

CONSULTATION_TIMES = (
    *(
        None,
        "",
        "consultation_time",
        "2025",
        "2025-3-7",
        "2025/03/07",
        "2025-02-30 09:00:00",
    ),
    *(
        "0000-00-00 00:00:00",
        "0000-01-01",
        " 2025-03-07",
        "2025-03-7 10:00",
        "２０２５-03-07",
    ),
    *(
        "2025-03-7T",
        "+2025-03-07",
        "2025-13-01",
        "2024-02-29",
        "2025-03-07junk",
        "2024-12-31",
    ),
    *(
        "2025-01-01 00:00:00",
        "2025-12-31 23:59:59",
        "2026-01-01",
        "2026-03-08 02:30:00",
    ),
    *("2026-03-16", "2026-03-17", "2026-04-12", "2026-04-13 08:00:00", "2031-07-01"),
)
COSTS = (
    *(
        None,
        "",
        "n/a",
        "1,200.00",
        " 12.5 ",
        "-0.99",
        "99999999.99",
        "100000000",
        "1.234",
    ),
    *("12.", ".5", "+3", "1e3", "7\n", "٣", "007", "80", "80", "80"),
)
TIMES = (
    None,
    datetime(2026, 3, 8, 2, 30, 0, 999999),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    *[
        NOW - timedelta(hours=hours, microseconds=offset_us)
        for hours in (0, 0.75, 1, 20, 24, 44, 168, 188, 308, 720, 1052, 8756)
        for offset_us in (-1, 0, 1)
    ],
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample(source):
        return source() if callable(source) else rng.choice(source)

    def make_rows(key_col: str, ids, **choices) -> list[dict]:
        """Build one row per ID, filling each other column from its choices or a callable."""
        return [
            {key_col: key} | {name: sample(choices[name]) for name in choices}
            for key in ids
        ]

    def nullable_decimals(*values: str) -> list[Decimal | None]:
        return [None, *map(Decimal, values)]

    def sample_role_codes() -> list[str | None]:
        return rng.choices(
            [*ROLE_CODES, "unknown", None], k=rng.choice([0, 0, 1, 1, 2, 4])
        )

    consultations = make_rows(
        "consultation_id",
        range(LARGE_ID_BASE, LARGE_ID_BASE + 400),
        doctor_id=[None, 5, *DOCTOR_IDS[:30], *DOCTOR_IDS[:1] * 15],
        patient_id=[None, *range(LARGE_ID_BASE, LARGE_ID_BASE + 25)],
        gender=(None, "", "M", "F", "m", "U"),
        consultation_time=CONSULTATION_TIMES,
        consultation_method=(None, "", " ", "图文", "图文", "电话"),
        disease_name=(*EDGE_CASE_TEXTS, "未知疾病"),
        disease_category=(*EDGE_CASE_TEXTS[:5], "未分类"),
        interactions=(None, 0, -2, 1, 7, 2**31 - 1),
        wait_minutes=(None, 0, 1, 2, 45, 2**31 - 1),
        treatment_cost=COSTS,
        is_satisfied=(None, "", " ", "1", "0", " OFF ", "No", "maybe", "0.0", "\tno"),
        complaint=(*EDGE_CASE_TEXTS, *LONG_TEXTS),
        loaded_at=TIMES[1:],
        dt=(
            "20241231",
            "20250101",
            "20260325",
            "20260411",
            "20260412",
            "20260413",
            "20260414",
        ),
    )
    consultations += rng.choices(consultations, k=40) + consultations[:1] * 200
    rng.shuffle(consultations)

    doctors = [
        doctor
        for dt in ("20260411", "20260412", "20260413", "20260414")
        for doctor in make_rows(
            "doctor_id",
            rng.sample(DOCTOR_IDS, 34),
            doctor_name=EDGE_CASE_TEXTS,
            doctor_title=(*EDGE_CASE_TEXTS, "主任医师", "住院医师", "主治医师"),
            department=EDGE_CASE_TEXTS,
            hospital_id=[None, 7, *HOSPITAL_IDS[:14]],
            consultation_price=nullable_decimals(
                "0", "-1", "49.99", "50", "100", "200", "300", "500"
            ),
            recommendation_star=nullable_decimals(
                "1.99", "2", "3", "4", "4.1", "4.3", "4.2", "4.5"
            ),
            doctor_response_rate=nullable_decimals("0", "99.99"),
            is_online=FLAGS,
            dt=[dt],
        )
    ]

    def sample_burst_time() -> datetime:
        seconds = rng.choice([0, 0, 0, 0, 1, 59, 60, 299, 300, 900, 960, 1200])
        return NOW - timedelta(
            hours=2, seconds=-seconds, microseconds=rng.choice([0, 0, 0, 1])
        )

    def make_audit_logs(ids, **overrides) -> list[dict]:
        defaults = {
            "user_id": [None, None, None, None, 9, *USER_IDS[:12]],
            "username": (None, "", "ann", "ANN", "bo"),
            "action_type": (
                "LOGIN",
                "login",
                "LOGIN_FAILED",
                "LOGOUT",
                "NEW_DEVICE_LOGIN",
                "",
            ),
            "description": (*EDGE_CASE_TEXTS, *LONG_TEXTS),
            "ip_address": IP_ADDRESSES,
            "user_agent": USER_AGENTS,
            "device_fingerprint": FINGERPRINTS,
            "status": (None, "", "success", "failed", "FAILED", "Error"),
            "request_data": (None, "", '{"page": 1}', "[]"),
            "created_at": TIMES,
        }
        return make_rows("log_id", ids, **defaults | overrides)

    menu_ids = [-1, 0, *range(LARGE_ID_BASE, LARGE_ID_BASE + 58)]
    menus = make_rows(
        "menu_id",
        menu_ids,
        parent_id=[None] * 8 + [404, *menu_ids],
        menu_name=EDGE_CASE_TEXTS[1:],
        sort_order=(None, -1, 0, 0, 5),
        permission_code=PERMISSIONS,
        is_active=(True, True, *FLAGS),
        role_codes=lambda: sample_role_codes() if rng.random() < 0.15 else [],
    )
    for child_index, parent_index in {0: 0, 1: 2, 2: 3, 3: 1, 4: 3}.items():
        menus[child_index]["parent_id"] = menu_ids[parent_index]

    counts = (None, 0, 5, 2**31 - 1)
    metric_values = (
        None,
        0.0,
        0.05,
        12.25,
        99.9,
        float("nan"),
        float("inf"),
        float("-inf"),
    )
    return {
        "consultations": consultations,
        "doctors": doctors,
        "hospitals": make_rows(
            "hospital_id",
            HOSPITAL_IDS,
            hospital_name=EDGE_CASE_TEXTS,
            hospital_level=(
                None,
                "",
                "三级甲等",
                "二级乙等",
                "一级医院",
                "未定级",
                " 三级",
            ),
            city=EDGE_CASE_TEXTS,
            province=(None, "", "north"),
            bed_count=counts,
        ),
        "app_users": make_rows(
            "user_id",
            USER_IDS,
            username=("", "abc", "abcd", "LANa", "\U0001f600" * 5, "l_n"),
            email=(None, "", "lan@example.invalid", "x@example.invalid"),
            phone=("00000000001", "", "lan"),
            is_active=FLAGS,
            is_staff=(False, *FLAGS),
            is_superuser=(False, False, False, False, False, *FLAGS[1:]),
            is_deleted=(False, False, False, *FLAGS[1:]),
            last_login=TIMES,
            last_login_ip=IP_ADDRESSES,
            date_joined=TIMES,
            user_profile=[
                None,
                *[{"real_name": name} for name in (None, "", "王小", "欧阳 小小")],
            ],
            role_codes=sample_role_codes,
        ),
        "app_roles": make_rows(
            "role_code",
            rng.sample(ROLE_CODES, 7),
            role_id=range(100),
            role_name=EDGE_CASE_TEXTS[1:],
            is_active=FLAGS,
            role_permissions=lambda: [
                rng.choice(
                    [None, *[{"code": code, "is_active": rng.choice(FLAGS)}] * 5]
                )
                for code in rng.choices(PERMISSIONS, k=rng.randrange(6))
            ],
        ),
        "menus": menus,
        "audit_logs": make_audit_logs(range(LARGE_ID_BASE, LARGE_ID_BASE + 300))
        + make_audit_logs(
            range(260),
            action_type=("LOGIN", "Login_Failed", "LOGIN_FAILED", "LOGIN_FAILED"),
            ip_address=["192.0.2.1"],
            created_at=sample_burst_time,
        ),
        "device_sessions": make_rows(
            "session_id",
            range(LARGE_ID_BASE, LARGE_ID_BASE + 120),
            user_id=USER_IDS[:15],
            device_fingerprint=FINGERPRINTS,
            user_agent=USER_AGENTS,
            forwarded_for=(
                *IP_ADDRESSES[:4],
                None,
                None,
                " 192.0.2.7 , 192.0.2.8",
                ",192.0.2.9",
            ),
            real_ip=IP_ADDRESSES[:4],
            peer_ip=IP_ADDRESSES,
            is_active=FLAGS,
            last_active_at=TIMES[:6],
            expired_at=TIMES,
            created_at=TIMES,
        ),
        "datasources": make_rows(
            "datasource_id",
            range(60),
            source_name=("Ward_1", "other", ""),
            source_type=("mysql", "MySQL", " mysql", "hive"),
            host=("ward.invalid", "db.invalid"),
            database_name=(None, "", "reWARD"),
            is_active=FLAGS,
            is_connected=FLAGS,
            is_default=FLAGS,
            latency=(*counts, -4),
            updated_at=TIMES[:4],
        ),
        "datasource_usage": make_rows(
            "usage_id",
            range(LARGE_ID_BASE, LARGE_ID_BASE + 200),
            datasource_id=(0, 0, 0, 1, 2, LARGE_ID_BASE),
            operation_type=("query", "Query", "connect", ""),
            duration=(0, 1, 5, 80, 2**31 - 1),
            success=(True, False),
            error_message=(*EDGE_CASE_TEXTS, *LONG_TEXTS),
            created_at=TIMES,
        ),
        "metric_samples": make_rows(
            "sample_id",
            range(LARGE_ID_BASE, LARGE_ID_BASE + 300),
            entity_kind=("cluster", "cluster", "cluster", "database", "Cluster"),
            entity_id=(1, 1, 1, 1, 2, LARGE_ID_BASE),
            sampled_at=TIMES[:8],
            memory_percent=metric_values,
            cpu_usage=metric_values,
            hdfs_percent=metric_values,
            connection_count=counts,
            active_nodes=counts,
            created_at=TIMES,
        ),
        "collection_runs": make_rows(
            "run_id",
            range(LARGE_ID_BASE, LARGE_ID_BASE + 150),
            task_id=[0] * 10 + [*range(LARGE_ID_BASE, LARGE_ID_BASE + 30)],
            task_name=EDGE_CASE_TEXTS[1:],
            datasource_id=(None, 0, 1, 404),
            status=(
                "completed",
                "completed",
                "Completed",
                "running",
                "failed",
                "pending",
            ),
            start_time=TIMES,
            duration=(*counts, -3),
            total_records=counts,
            success_records=counts,
            failed_records=counts,
            triggered_by=[None, None, 9, *USER_IDS[:3]],
            created_at=(None, None, None, *TIMES[::3]),
        ),
        "collection_tasks": make_rows(
            "task_id",
            [0, *range(LARGE_ID_BASE + 5, LARGE_ID_BASE + 125)],
            task_name=EDGE_CASE_TEXTS[1:],
            task_type=("scheduled", "manual", "on_demand"),
            status=("completed", "running", "pending"),
            is_active=(None, True, False),
            created_at=(None, *TIMES[::3]),
        ),
    }
