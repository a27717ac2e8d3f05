"""DuckDB reference queries that compute the exact values the estimates are tested against."""

from clinimart.marts.sql import SNAPSHOT_CTES, VISITS

EXACT_PATIENT_REACH = f"""{SNAPSHOT_CTES},
    seen AS (FROM visits LEFT JOIN staff USING (doctor_id) WHERE patient_id IS NOT NULL)
    SELECT scope, member, count(DISTINCT patient_id) AS patient_count
    FROM (
        SELECT 'hospital' AS scope, known_id::varchar AS member, patient_id FROM seen
        UNION ALL SELECT 'city', city, patient_id FROM seen
        UNION ALL SELECT 'overall', 'all', patient_id FROM seen
    )
    WHERE member IS NOT NULL GROUP BY ALL"""

ACTUAL_AND_BASELINE_COUNTS = f"""WITH {VISITS}
    SELECT forecast_date, (SELECT count(*) FROM visits WHERE day = forecast_date) AS actual_count,
           (SELECT count(*) / 8 FROM visits WHERE day BETWEEN '2026-01-20' AND '2026-03-16'
            AND isodow(day) = isodow(forecast_date)) AS baseline_count
    FROM (SELECT date '2026-03-17' + range::int AS forecast_date FROM range(28))"""

HELD_OUT_COMPLAINTS = """
    SELECT DISTINCT consultation_id, nullif(disease_category, '') AS actual_category
    FROM consultations WHERE complaint <> '' AND (dt >= '20260101' OR actual_category IS NULL)"""
