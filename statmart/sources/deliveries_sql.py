"""Independent DuckDB SQL stating the results of the download-log queries, used to test the Spark plans.

Each constant is a standalone query over the landing tables registered as views under their
own names (``fetch_log``, ``population_lines``, ...).
"""

# The current delivery of every file: latest successful attempt, ties to the larger fetch_id.
CURRENT_DELIVERY_CTE = """
current_delivery AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT f.*, row_number() OVER (
            PARTITION BY country, file_name ORDER BY requested_at DESC, fetch_id DESC) AS rn
        FROM fetch_log f WHERE http_status = 200)
    WHERE rn = 1
)"""

CURRENT_FILES_SQL = f"""
WITH {CURRENT_DELIVERY_CTE},
per_file AS (
    SELECT country, file_name,
           count(*) FILTER (WHERE http_status = 200) AS deliveries,
           count(*) AS attempts
    FROM fetch_log GROUP BY country, file_name
)
SELECT c.country, c.dataset, c.file_name,
       TRY_CAST(NULLIF(regexp_extract(c.file_name, '[0-9]+'), '') AS INTEGER) AS year,
       c.fetch_id, c.requested_at, c.landed_at, p.deliveries, p.attempts
FROM current_delivery c JOIN per_file p USING (country, file_name)
"""

FETCH_OUTCOMES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, file_name ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM fetch_log
)
SELECT country, file_name,
       count(*) AS attempts,
       count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
       bool_or(coalesce(http_status = 200, false)) AS ok,
       max(http_status) FILTER (WHERE rn = 1) AS last_status,
       max(error) FILTER (WHERE rn = 1) AS last_error,
       min(requested_at) AS first_requested_at,
       max(landed_at) AS last_landed_at
FROM ranked GROUP BY country, file_name
"""

EXPECTED_FILES_CTE = """
expected AS (
    SELECT 'pobmun' || y || '.csv' AS file_name FROM range(2008, 2025) t(y)
    UNION ALL SELECT 'economic_sector_province.csv'
    UNION ALL SELECT 'death_causes_province.csv'
)"""

CHECK_MISSING_INPUTS_SQL = f"""
WITH {EXPECTED_FILES_CTE},
countries AS (SELECT DISTINCT country FROM fetch_log),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, file_name ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM fetch_log
),
per_file AS (
    SELECT country, file_name, count(*) AS attempts,
           bool_or(coalesce(http_status = 200, false)) AS ok,
           max(error) FILTER (WHERE rn = 1) AS last_error
    FROM ranked GROUP BY country, file_name
)
SELECT c.country, e.file_name, coalesce(p.attempts, 0) AS attempts, p.last_error
FROM countries c CROSS JOIN expected e
LEFT JOIN per_file p ON p.country = c.country AND p.file_name = e.file_name
WHERE NOT coalesce(p.ok, false)
"""

LATE_LANDINGS_SQL = """
WITH ok AS (SELECT * FROM fetch_log WHERE http_status = 200)
SELECT a.fetch_id, a.country, a.file_name, a.requested_at, a.landed_at,
       (epoch_us(a.landed_at) - epoch_us(a.requested_at)) / 1e6 AS delay_seconds,
       EXISTS (
           SELECT 1 FROM ok b
           WHERE b.country = a.country AND b.file_name = a.file_name
             AND b.requested_at > a.requested_at AND b.landed_at < a.landed_at
       ) AS overtaken
FROM ok a
WHERE epoch_us(a.landed_at) - epoch_us(a.requested_at) > CAST(3600000000 AS BIGINT)
"""
