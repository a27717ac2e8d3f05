"""DuckDB reference queries that the tests use as the expected output of each job."""

from clinimart.marts import sql as marts

OVERVIEW_SNAPSHOT_JOB = f"""{marts.SNAPSHOT_CTES}
    SELECT unnest(['医院总数', '医生总数', '问诊总量', '疾病种类', '城市数量', '科室数量'])
               AS indicator_name,
           unnest([count(DISTINCT hospital_id), count(DISTINCT doctor_id), nullif(count(*), 0),
                   count(DISTINCT disease_name), count(DISTINCT city), count(DISTINCT department)])
               AS indicator_value,
           timestamp '2026-04-14 02:00:00' AS etl_time, '20260413' AS dt
    FROM visits LEFT JOIN staff USING (doctor_id)"""

FULL_MART_REFRESH = f"""{marts.SNAPSHOT_CTES}
    SELECT 'ads_overview' AS mart_name, 6::bigint AS row_count
    UNION ALL SELECT 'ads_doctor_ranking', count(*) FROM register
    UNION ALL SELECT 'ads_hospital_ranking', count(*) FROM hospitals
    UNION ALL SELECT 'ads_hospital_level_analysis', count(DISTINCT [hospital_level]) FROM hospitals
    UNION ALL SELECT 'ads_city_medical_comparison', count(DISTINCT [city]) FROM hospitals
    UNION ALL SELECT 'ads_region_medical_resource', count(DISTINCT [province, city]) FROM hospitals
    UNION ALL SELECT 'ads_doctor_title_analysis', count(DISTINCT [doctor_title]) FROM register
    UNION ALL SELECT 'ads_department_service_analysis', count(DISTINCT [department, city])
              FROM staff
    UNION ALL SELECT 'ads_disease_analysis', count(DISTINCT [disease_category, disease_name])
              FROM visits
    UNION ALL SELECT 'ads_consultation_trend', count(DISTINCT [day::varchar, consultation_method])
              FROM visits WHERE day IS NOT NULL
    UNION ALL SELECT 'ads_price_range_analysis', count(*) FROM ({marts.PRICE_METRICS})
    UNION ALL SELECT 'ads_satisfaction_analysis', count(*) FROM ({marts.SATISFACTION_METRICS})"""

INCREMENTAL_TREND_REFRESH = f"""WITH {marts.VISITS}
    SELECT day AS consultation_date, consultation_method, count(*) AS consultation_count,
           avg(interactions) AS avg_interactions, max(dt) AS last_dt
    FROM visits WHERE day IS NOT NULL GROUP BY ALL"""

DAILY_WAREHOUSE_RUN = f"""{marts.SNAPSHOT_CTES},
    landed AS (
        SELECT consultation_id AS id, ({marts.CONSULTATION_DATE_EXPR}) IS NOT NULL AS valid, known_id
        FROM consultations LEFT JOIN staff USING (doctor_id)
    )
    SELECT 'landed' AS stage, count(*) AS row_count FROM landed
    UNION ALL SELECT 'rejected', count(*) FROM landed WHERE NOT valid
    UNION ALL SELECT 'repeated', count(*) - count(DISTINCT id) FROM landed WHERE valid
    UNION ALL SELECT 'detail', count(DISTINCT id) FROM landed WHERE valid
    UNION ALL SELECT 'unassigned', count(DISTINCT id) FROM landed WHERE valid AND known_id IS NULL
    UNION ALL SELECT 'summarized', count(DISTINCT id) FROM landed
              WHERE valid AND known_id IS NOT NULL
    UNION ALL SELECT unnest(['mart', 'served']), count(*) FROM hospitals"""
