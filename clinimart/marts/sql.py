"""DuckDB reference queries for the marts, used by the tests to verify the Spark jobs."""

CONSULTATION_DATE_EXPR = """
    CASE WHEN regexp_matches(consultation_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND NOT starts_with(consultation_time, '0000')
         THEN try_cast(left(consultation_time, 10) AS date) END"""

VISITS = f"visits AS (SELECT *, {CONSULTATION_DATE_EXPR} AS day FROM (SELECT DISTINCT * FROM consultations))"

STAFF_CTES = """
    staff AS (
        SELECT d.*, h.hospital_id AS known_id, h.hospital_name, h.city, h.province,
               h.hospital_level, coalesce(v.n, 0) AS n, v.mean_interactions,
               d.consultation_price AS price, d.recommendation_star AS star
        FROM register d
        LEFT JOIN hospitals h USING (hospital_id)
        LEFT JOIN (
            SELECT doctor_id, count(*) AS n, avg(interactions) AS mean_interactions
            FROM visits GROUP BY doctor_id
        ) v USING (doctor_id)
    ),
    sites AS (
        SELECT h.*, count(s.doctor_id) AS doctor_count,
               coalesce(sum(s.n), 0)::bigint AS consultation_count,
               avg(s.price) AS avg_consultation_price, avg(s.star) AS avg_recommendation_star
        FROM hospitals h LEFT JOIN staff s USING (hospital_id)
        GROUP BY ALL
    )"""

SNAPSHOT_CTES = (
    f"WITH {VISITS}, register AS (FROM doctors WHERE dt = '20260413'), {STAFF_CTES}"
)

SERVICE_SUMMARIES = f"""{SNAPSHOT_CTES},
    members AS (
        SELECT v.doctor_id::varchar AS doctor, s.hospital_id::varchar AS hospital, s.department,
               s.city, v.disease_name AS disease, v.day::varchar AS day
        FROM visits v LEFT JOIN staff s USING (doctor_id)
    )
    SELECT summary, member, count(*) AS consultation_count, '20260413' AS dt
    FROM members
    UNPIVOT INCLUDE NULLS (member FOR summary IN (doctor, hospital, department, city, disease, day))
    GROUP BY ALL"""

CONSULTATION_TREND = f"""WITH {VISITS}
    SELECT day AS consultation_date, consultation_method, count(*) AS consultation_count,
           avg(interactions) AS avg_interactions,
           100 * count(*) FILTER (gender = 'M') / count(*) AS male_ratio,
           100 * count(*) FILTER (gender = 'F') / count(*) AS female_ratio, '20260413' AS dt
    FROM visits WHERE day IS NOT NULL GROUP BY ALL"""

PATIENT_TREND = f"""WITH {VISITS},
    firsts AS (SELECT patient_id, min(day) AS first_day FROM visits GROUP BY patient_id)
    SELECT day AS consultation_date, count(*) AS consultation_count,
           count(DISTINCT patient_id) FILTER (first_day = day) AS new_patient_count,
           count(DISTINCT patient_id) FILTER (first_day < day) AS return_patient_count,
           '20260413' AS dt
    FROM visits LEFT JOIN firsts USING (patient_id) WHERE day IS NOT NULL GROUP BY ALL"""

DOCTOR_RANKING = f"""{SNAPSHOT_CTES}
    SELECT doctor_id, doctor_name, doctor_title, department, hospital_name, city,
           n AS consultation_count, consultation_price, recommendation_star, doctor_response_rate,
           mean_interactions AS avg_interactions, dt
    FROM staff"""

HOSPITAL_RANKING = f"""{SNAPSHOT_CTES}
    SELECT * EXCLUDE (province, bed_count),
           row_number() OVER (ORDER BY consultation_count DESC, hospital_id) AS ranking,
           '20260413' AS dt
    FROM sites"""

DISEASE_METRICS = """
    SELECT disease_category, disease_name,
           (SELECT department FROM visits o JOIN staff USING (doctor_id)
            WHERE o.disease_category IS NOT DISTINCT FROM v.disease_category
              AND o.disease_name IS NOT DISTINCT FROM v.disease_name AND department IS NOT NULL
            GROUP BY department ORDER BY count(*) DESC, department LIMIT 1) AS department,
           count(*) AS consultation_count,
           100 * count(*) / (SELECT count(*) FROM visits) AS consultation_ratio,
           count(DISTINCT doctor_id) AS doctor_count, count(DISTINCT hospital_id) AS hospital_count,
           row_number() OVER (ORDER BY count(*) DESC, disease_category, disease_name) AS ranking
    FROM visits v LEFT JOIN staff USING (doctor_id)
    GROUP BY disease_category, disease_name"""

DISEASE_ANALYSIS = (
    f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({DISEASE_METRICS})"
)

DEPARTMENT_METRICS = """
    SELECT department, city, count(*) AS doctor_count, count(DISTINCT known_id) AS hospital_count,
           sum(n)::bigint AS consultation_count, avg(price) AS avg_consultation_price,
           avg(star) AS avg_recommendation_star,
           100 * count(*) FILTER (is_online) / count(*) AS online_ratio,
           first(hospital_name ORDER BY at_hospital DESC, known_id)
               FILTER (known_id IS NOT NULL) AS top_hospital
    FROM (SELECT *, sum(n) OVER (PARTITION BY department, known_id) AS at_hospital FROM staff)
    GROUP BY department, city"""

DEPARTMENT_SERVICE = (
    f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({DEPARTMENT_METRICS})"
)

IS_SATISFIED = (
    "lower(trim(is_satisfied, ' ')) NOT IN ('0', 'false', 'f', 'no', 'n', 'off', '')"
)

DEPARTMENT_WAITING = f"""{SNAPSHOT_CTES},
    totals AS (
        SELECT department, count(*) AS consultation_count, sum(wait_minutes) AS waited,
               nullif(count(wait_minutes), 0) AS waits, count(is_satisfied) AS rated_count,
               count(*) FILTER ({IS_SATISFIED}) AS satisfied
        FROM visits JOIN register USING (doctor_id)
        WHERE trim(department, ' ') <> '' GROUP BY department
    )
    SELECT department, consultation_count,
           (sign(waited) * ((200 * abs(waited) + waits) // (2 * waits)) / 100)::decimal(12,2)
               AS avg_wait_time,
           rated_count,
           ((20000 * satisfied + rated_count) // nullif(2 * rated_count, 0) / 100)::decimal(5,2)
               AS satisfaction_rate,
           '20260413' AS dt
    FROM totals"""

REGION_RESOURCE = f"""{SNAPSHOT_CTES}
    SELECT province, city, count(*) AS hospital_count, sum(doctor_count)::bigint AS doctor_count,
           coalesce(sum(bed_count), 0)::bigint AS bed_count, '20260413' AS dt
    FROM sites GROUP BY ALL"""

CITY_METRICS = """
    SELECT city, count(*) AS hospital_count, sum(doctor_count)::bigint AS doctor_count,
           sum(consultation_count)::bigint AS consultation_count,
           avg(CASE left(hospital_level, 2) WHEN '三级' THEN 3 WHEN '二级' THEN 2
                                            WHEN '一级' THEN 1 END) AS avg_hospital_level,
           (SELECT avg(price) FROM staff s WHERE known_id IS NOT NULL
            AND s.city IS NOT DISTINCT FROM sites.city) AS avg_consultation_price,
           (SELECT avg(star) FROM staff s WHERE known_id IS NOT NULL
            AND s.city IS NOT DISTINCT FROM sites.city) AS avg_recommendation_star,
           first(hospital_name ORDER BY sites.consultation_count DESC, hospital_id) AS top_hospital
    FROM sites GROUP BY city"""

CITY_COMPARISON = f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({CITY_METRICS})"

LEVEL_METRICS = """
    SELECT hospital_level, count(*) AS hospital_count,
           100 * count(*) / (SELECT count(*) FROM hospitals) AS hospital_ratio,
           sum(doctor_count)::bigint AS doctor_count,
           sum(consultation_count)::bigint AS consultation_count,
           avg(h.doctor_count) AS avg_doctor_per_hospital,
           (SELECT avg(price) FROM staff s WHERE known_id IS NOT NULL
            AND s.hospital_level IS NOT DISTINCT FROM h.hospital_level) AS avg_consultation_price,
           (SELECT avg(star) FROM staff s WHERE known_id IS NOT NULL
            AND s.hospital_level IS NOT DISTINCT FROM h.hospital_level) AS avg_recommendation_star,
           row_number() OVER (ORDER BY count(*) DESC, hospital_level) AS ranking
    FROM sites h GROUP BY hospital_level"""

HOSPITAL_LEVEL = f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({LEVEL_METRICS})"

DOCTOR_SHARES = """
    count(*) AS doctor_count, 100 * count(*) / (SELECT count(*) FROM staff) AS doctor_ratio,
    sum(n)::bigint AS consultation_count"""

TITLE_METRICS = f"""
    SELECT doctor_title, {DOCTOR_SHARES}, avg(price) AS avg_consultation_price,
           avg(star) AS avg_recommendation_star, avg(doctor_response_rate) AS avg_response_rate,
           row_number() OVER (ORDER BY count(*) DESC, doctor_title) AS ranking
    FROM staff GROUP BY doctor_title"""

DOCTOR_TITLE = f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({TITLE_METRICS})"

PRICE_METRICS = f"""
    SELECT price_range, {DOCTOR_SHARES}, avg(star) AS avg_recommendation_star,
           avg(doctor_response_rate) AS avg_response_rate,
           row_number() OVER (ORDER BY count(*) DESC, price_range) AS ranking
    FROM (
        SELECT *, CASE WHEN price >= 500 THEN '500元以上' WHEN price >= 300 THEN '300-500元'
                       WHEN price >= 200 THEN '200-300元' WHEN price >= 100 THEN '100-200元'
                       WHEN price >= 50 THEN '50-100元' WHEN price < 50 THEN '0-50元'
                  END AS price_range
        FROM staff
    ) GROUP BY price_range"""

PRICE_RANGE = f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({PRICE_METRICS})"

SATISFACTION_METRICS = f"""
    SELECT satisfaction_level, {DOCTOR_SHARES}, avg(price) AS avg_consultation_price,
           row_number() OVER (ORDER BY count(*) DESC, satisfaction_level) AS ranking
    FROM (
        SELECT *, CASE WHEN star >= 4.5 THEN '非常满意' WHEN star >= 4 THEN '满意'
                       WHEN star >= 3 THEN '一般' WHEN star >= 2 THEN '不满意'
                       WHEN star < 2 THEN '非常不满意' END AS satisfaction_level
        FROM staff
    ) GROUP BY satisfaction_level"""

SATISFACTION = (
    f"{SNAPSHOT_CTES} SELECT *, '20260413' AS dt FROM ({SATISFACTION_METRICS})"
)

IS_VALID_COST = (
    "regexp_full_match(trim(treatment_cost, ' '), '-?[0-9]{1,8}([.][0-9]{1,2})?')"
)

TREATMENT_COST = f"""{SNAPSHOT_CTES},
    priced AS (
        SELECT disease_category, disease_name, city, {IS_SATISFIED} AS satisfied,
               if({IS_VALID_COST}, (try_cast(treatment_cost AS decimal(12,2)) * 100)::bigint, NULL)
                   AS cents
        FROM visits LEFT JOIN staff USING (doctor_id)
    )
    SELECT ['disease', 'city', 'overall'][grouping(disease_name, city)] AS scope,
           disease_category, disease_name, city, count(*) AS consultation_count,
           count(cents) AS costed_count,
           (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0))
               * 0.01)::decimal(10,2) AS avg_treatment_cost,
           ((20000 * count_if(satisfied) + count(satisfied)) // nullif(2 * count(satisfied), 0)
               * 0.01)::decimal(5,2) AS satisfaction_rate,
           '20260413' AS dt
    FROM priced
    GROUP BY GROUPING SETS ((disease_category, disease_name), (city), ()) HAVING count(*) > 0"""
