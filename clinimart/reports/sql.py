"""DuckDB reference queries that the tests use as the expected output of each Spark report."""

from clinimart.marts import sql as marts

LATEST_SNAPSHOT_CTES = f"""WITH {marts.VISITS},
    register AS (FROM doctors WHERE dt = (SELECT max(dt) FROM doctors)), {marts.STAFF_CTES}"""

DAILY_TREND_CTES = f"""WITH {marts.VISITS},
    days AS (
        SELECT day, count(*) AS n, coalesce(avg(interactions), 0) AS mean,
               count(*) FILTER (gender = 'M') AS men, count(*) FILTER (gender = 'F') AS women
        FROM visits WHERE day IS NOT NULL GROUP BY day, consultation_method
    )"""

TREND_MEASURES = """
    sum(n)::bigint AS consultation_count, sum(n * mean) / sum(n) AS avg_interactions,
    100 * sum(men) / sum(n) AS male_ratio, 100 * sum(women) / sum(n) AS female_ratio"""

CONSULTATION_TREND_REPORT = f"""{DAILY_TREND_CTES},
    labelled AS (
        SELECT 'day' AS period, day::varchar AS period_start, * FROM days
        UNION ALL SELECT 'week', date_trunc('week', day)::date::varchar, * FROM days
        UNION ALL SELECT 'month', strftime(day, '%Y-%m'), * FROM days
        UNION ALL SELECT 'quarter', strftime(day, '%Y-Q') || quarter(day), * FROM days
    ),
    buckets AS (
        SELECT period, period_start, {TREND_MEASURES} FROM labelled GROUP BY period, period_start
        QUALIFY row_number() OVER (PARTITION BY period ORDER BY period_start DESC) <= 180
    )
    SELECT period, period_start,
           row_number() OVER (PARTITION BY period ORDER BY period_start) AS list_position,
           '全部' AS consultation_method, * EXCLUDE (period, period_start)
    FROM buckets"""

CONSULTATION_TREND_RANGE = f"""{DAILY_TREND_CTES}
    SELECT date_trunc('week', day)::date::varchar AS period_start, {TREND_MEASURES}
    FROM days WHERE year(day) = 2025 GROUP BY 1"""

DAILY_TREND_CHART = f"""{DAILY_TREND_CTES}
    SELECT day::varchar AS period_start, row_number() OVER (ORDER BY day) AS list_position,
           '全部' AS consultation_method, * EXCLUDE (day)
    FROM (SELECT day, {TREND_MEASURES} FROM days GROUP BY day ORDER BY day DESC LIMIT 20)"""

DAILY_TOTALS = f"""WITH {marts.VISITS}
    SELECT day AS consultation_date, count(*) AS consultation_count,
           row_number() OVER (ORDER BY day DESC) AS ranking
    FROM visits WHERE day IS NOT NULL GROUP BY day QUALIFY ranking <= 24"""

DEPARTMENT_CTES = f"""{LATEST_SNAPSHOT_CTES},
    departments AS (
        SELECT department, sum(doctor_count)::bigint AS doctor_count,
               sum(hospital_count)::bigint AS hospital_count, sum(n)::bigint AS consultation_count,
               coalesce(sum(avg_consultation_price * n) / nullif(sum(n), 0), 0)
                   AS avg_consultation_price,
               coalesce(sum(avg_recommendation_star * n) / nullif(sum(n), 0), 0)
                   AS avg_recommendation_star,
               coalesce(sum(online_ratio * n) / nullif(sum(n), 0), 0) AS online_ratio,
               coalesce(max(top_hospital), '') AS top_hospital
        FROM (SELECT *, consultation_count AS n FROM ({marts.DEPARTMENT_METRICS}))
        WHERE trim(department, ' ') <> '' GROUP BY department
    )"""

DEPARTMENT_SERVICE_REPORT = f"""{DEPARTMENT_CTES}
    SELECT row_number() OVER (ORDER BY consultation_count DESC, department) AS ranking, *
    FROM departments QUALIFY ranking <= 20"""

DEPARTMENT_SATISFACTION_REPORT = f"""{DEPARTMENT_CTES}
    SELECT row_number() OVER (
               ORDER BY consultation_count = 0, round(avg_recommendation_star, 6) DESC,
                        consultation_count DESC, department) AS ranking,
           department, avg_recommendation_star, consultation_count, top_hospital
    FROM departments QUALIFY ranking <= 20"""

DEPARTMENT_DISTRIBUTION = f"""{DEPARTMENT_CTES}
    SELECT row_number() OVER (ORDER BY consultation_count DESC, department) AS ranking,
           department, consultation_count, doctor_count
    FROM departments QUALIFY ranking <= 10"""

DEPARTMENT_RADAR_SCORES = f"""{LATEST_SNAPSHOT_CTES},
    figures AS (
        SELECT department, count(*) AS doctor_score, sum(n) AS consultation_score,
               coalesce(avg(price), 0) AS price_score, coalesce(avg(star), 0) AS star_score,
               100 * count(*) FILTER (is_online) / count(*) AS online_score
        FROM staff WHERE trim(department, ' ') <> '' GROUP BY department
    )
    SELECT department,
           coalesce(100 * (COLUMNS('.*_score') - min(COLUMNS('.*_score')) OVER ())
               / nullif(max(COLUMNS('.*_score')) OVER () - min(COLUMNS('.*_score')) OVER (), 0),
               100)
    FROM figures"""

HOSPITAL_RANKING_PAGE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT row_number() OVER (ORDER BY consultation_count DESC, hospital_id) AS ranking,
           hospital_id, hospital_name, hospital_level, city, doctor_count, consultation_count,
           coalesce(COLUMNS('^avg_'), 0), count(*) OVER () AS total,
           (total + 9) // 10 AS total_pages, total_pages > 2 AS has_next, true AS has_previous
    FROM sites QUALIFY ranking BETWEEN 11 AND 20"""

TOP_RATED_HOSPITALS = f"""{LATEST_SNAPSHOT_CTES}
    SELECT row_number() OVER (ORDER BY round(avg_recommendation_star, 12) DESC, hospital_id)
               AS ranking,
           * EXCLUDE (province, bed_count, avg_consultation_price)
    FROM sites QUALIFY ranking <= 20"""

TOP_RATED_DOCTORS = f"""{LATEST_SNAPSHOT_CTES}
    SELECT doctor_id, doctor_name, doctor_title, department, hospital_name, city,
           n AS consultation_count, consultation_price, recommendation_star, doctor_response_rate,
           mean_interactions AS avg_interactions,
           row_number() OVER (ORDER BY star DESC, doctor_id) AS list_position
    FROM staff QUALIFY list_position <= 20"""

DOCTOR_RANKING_PAGE = f"""{LATEST_SNAPSHOT_CTES},
    lists AS (
        SELECT 'consultation' AS rank_type,
               row_number() OVER (ORDER BY n DESC, doctor_id) AS ranking, * FROM staff
        UNION ALL
        SELECT 'satisfaction', row_number() OVER (ORDER BY star DESC, doctor_id), * FROM staff
    )
    SELECT rank_type, ranking, doctor_id, doctor_name, doctor_title, department, hospital_name,
           city, n AS consultation_count, coalesce(price, 0)::double AS consultation_price,
           coalesce(star, 0)::double AS recommendation_star,
           coalesce(doctor_response_rate, 0)::double AS doctor_response_rate,
           coalesce(mean_interactions, 0) AS avg_interactions
    FROM lists WHERE ranking <= 100"""

DOCTORS_BY_TITLE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT doctor_title,
           row_number() OVER (PARTITION BY doctor_title ORDER BY n DESC, doctor_id) AS ranking,
           doctor_id, doctor_name, department, hospital_name, n AS consultation_count,
           coalesce(price, 0)::double AS consultation_price,
           coalesce(star, 0)::double AS recommendation_star
    FROM staff WHERE doctor_title IS NOT NULL QUALIFY ranking <= 10"""

FIRST_PAGE_COLUMNS = """
    coalesce(COLUMNS('_count$|_ratio$|^avg_'), 0), count(*) OVER () AS total,
    (total + 9) // 10 AS total_pages, total_pages > 1 AS has_next, false AS has_previous"""

HOSPITAL_LEVEL_PAGE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT ranking, hospital_level, {FIRST_PAGE_COLUMNS}
    FROM ({marts.LEVEL_METRICS}) QUALIFY ranking <= 10"""

DOCTOR_TITLE_PAGE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT ranking, doctor_title, {FIRST_PAGE_COLUMNS}
    FROM ({marts.TITLE_METRICS}) QUALIFY ranking <= 10"""

PRICE_RANGE_PAGE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT ranking, price_range, {FIRST_PAGE_COLUMNS} FROM ({marts.PRICE_METRICS})"""

SATISFACTION_PAGE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT ranking, satisfaction_level, {FIRST_PAGE_COLUMNS} FROM ({marts.SATISFACTION_METRICS})"""

REGION_RESOURCES_REPORT = f"""{LATEST_SNAPSHOT_CTES}
    SELECT row_number() OVER (ORDER BY count(*) DESC, city) AS ranking, city,
           count(*) AS hospital_count, sum(doctor_count)::bigint AS doctor_count
    FROM sites WHERE trim(city, ' ') <> '' GROUP BY city QUALIFY ranking <= 50"""

CITY_COMPARISON_PAGE = f"""{LATEST_SNAPSHOT_CTES}
    SELECT row_number() OVER (ORDER BY doctor_count DESC, city) AS ranking, city,
           coalesce(COLUMNS('_count$|_price$|_star$'), 0), top_hospital, count(*) OVER () AS total
    FROM ({marts.CITY_METRICS}) QUALIFY ranking <= 50"""

CITY_DETAIL = f"""{LATEST_SNAPSHOT_CTES}
    SELECT city, coalesce(COLUMNS('_count$|^avg_'), 0), top_hospital
    FROM ({marts.CITY_METRICS})
    WHERE trim(city, ' ') <> '' ORDER BY hospital_count DESC, city LIMIT 1"""

DISEASE_RANKING = (
    f"{LATEST_SNAPSHOT_CTES} FROM ({marts.DISEASE_METRICS}) WHERE ranking <= 50"
)

DISEASE_RANKING_BY_CATEGORY = f"""{LATEST_SNAPSHOT_CTES}
    SELECT disease_category, disease_name, ranking, consultation_count, consultation_ratio,
           doctor_count
    FROM ({marts.DISEASE_METRICS}) WHERE disease_category <> ''
    QUALIFY row_number() OVER (PARTITION BY disease_category ORDER BY ranking) <= 50"""

DISEASE_BREAKDOWN = """
    WITH pairs AS (
        SELECT coalesce(nullif(disease_category, ''), '未分类') AS disease_category,
               coalesce(nullif(disease_name, ''), '未知疾病') AS disease_name,
               count(DISTINCT consultation_id) AS consultation_count
        FROM consultations GROUP BY 1, 2
    )
    SELECT row_number() OVER (ORDER BY consultation_count DESC, disease_category, disease_name)
               AS ranking, *
    FROM pairs QUALIFY ranking <= 20"""

OVERVIEW_WIDE = """
    SELECT s.dt, count(DISTINCT d.hospital_id) AS total_hospitals,
           count(DISTINCT c.doctor_id) AS total_doctors,
           count(DISTINCT c.consultation_id) AS total_consultations,
           count(DISTINCT c.disease_name) AS total_diseases, count(DISTINCT h.city) AS total_cities,
           count(DISTINCT d.department) AS total_departments
    FROM (SELECT DISTINCT dt FROM doctors) s
    LEFT JOIN consultations c ON c.dt <= s.dt
    LEFT JOIN doctors d ON d.doctor_id = c.doctor_id AND d.dt = s.dt
    LEFT JOIN hospitals h ON h.hospital_id = d.hospital_id
    GROUP BY s.dt"""

DASHBOARD_CHART_SERIES = f"""{LATEST_SNAPSHOT_CTES},
    bars (chart, label, amount) AS (
        SELECT 'department', department, count(*) FROM staff GROUP BY department, city
        UNION ALL SELECT 'hospital', hospital_name, doctor_count FROM sites
        UNION ALL SELECT 'region', city, sum(doctor_count)::bigint FROM sites GROUP BY city
        UNION ALL SELECT 'disease', disease_name, count(*) FROM visits
                  GROUP BY disease_category, disease_name
        UNION ALL SELECT 'level', hospital_level, count(*) FROM hospitals GROUP BY hospital_level
        UNION ALL SELECT 'doctor_title', doctor_title, count(*) FROM staff GROUP BY doctor_title
    )
    SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY amount DESC, label) AS ranking,
           label, amount
    FROM bars QUALIFY ranking <= 15 OR chart IN ('level', 'doctor_title')
    UNION ALL
    SELECT 'trend', row_number() OVER (ORDER BY day DESC) AS ranking, day::varchar, count(*)
    FROM visits WHERE day IS NOT NULL GROUP BY day QUALIFY ranking <= 30"""
