"""Independent DuckDB SQL stating the results of the monitoring, revision and history queries."""

from statmart.plans.staging_sql import (
    ALL_POPULATION_CTE,
    CURRENT_POPULATION_CTE,
    SECTOR_ROWS_CTE,
    DEATH_ROWS_CTE,
    label_code,
    label_name,
    population_cells_cte,
    trim_u,
)
from statmart.plans.warehouse_sql import BUILT_CTES, CHECK_CTES, LOADED_CTES
from statmart.sources.deliveries_sql import CURRENT_DELIVERY_CTE

PROVINCE_LABEL_MAP_SQL = f"""
WITH ok AS (SELECT fetch_id, country FROM fetch_log WHERE http_status = 200),
labels AS (
    SELECT fetch_id, provincias FROM sector_rows UNION ALL SELECT fetch_id, provincias FROM death_rows
),
counted AS (
    SELECT ok.country, l.provincias AS label, count(*) AS rows
    FROM labels l JOIN ok USING (fetch_id) GROUP BY ALL
)
SELECT country, label, {label_code('label')} AS cpro, {label_name('label')} AS cpro_name, rows FROM counted
"""

TOP_PARSE_FAILURES_SQL = f"""
WITH {SECTOR_ROWS_CTE},{DEATH_ROWS_CTE},
failing AS (
    SELECT country, provincias AS label FROM sector_kept WHERE {label_code('label')} IS NULL
    UNION ALL
    SELECT country, provincias FROM deaths_kept WHERE {label_code('label')} IS NULL
),
counted AS (SELECT country, label, count(*) AS rows FROM failing GROUP BY ALL),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY rows DESC, label) AS INTEGER) AS rank FROM counted
)
SELECT * FROM ranked WHERE rank <= 50
"""

PROFILE_SHAPE_SQL = f"""
WITH ok AS (SELECT fetch_id, country, file_name FROM fetch_log WHERE http_status = 200),
pop AS (
    SELECT l.fetch_id, string_split(l.line, ';') AS f FROM population_lines l WHERE l.line_no >= 3
),
pop_shape AS (
    SELECT fetch_id, count(*) AS rows, CAST(max(len(f)) AS INTEGER) AS max_fields,
           CAST(sum(len(list_filter(f[1:7], lambda x: x = '')) + greatest(7 - len(f), 0)) AS BIGINT) AS missing_cells
    FROM pop GROUP BY fetch_id
),
sec_shape AS (
    SELECT fetch_id, count(*) AS rows, 4 AS max_fields,
           CAST(sum((provincias IS NULL)::INT + (sector IS NULL)::INT + (periodo IS NULL)::INT + (total IS NULL)::INT) AS BIGINT)
    FROM sector_rows GROUP BY fetch_id
),
dea_shape AS (
    SELECT fetch_id, count(*) AS rows, 5 AS max_fields,
           CAST(sum((causa IS NULL)::INT + (sexo IS NULL)::INT + (provincias IS NULL)::INT + (periodo IS NULL)::INT
                    + (total IS NULL)::INT) AS BIGINT)
    FROM death_rows GROUP BY fetch_id
),
shapes AS (SELECT * FROM pop_shape UNION ALL SELECT * FROM sec_shape UNION ALL SELECT * FROM dea_shape)
SELECT ok.fetch_id, ok.country, ok.file_name, s.rows, CAST(s.max_fields AS INTEGER) AS max_fields, s.missing_cells
FROM ok JOIN shapes s USING (fetch_id)
"""

NULL_COUNTS_SQL = f"""
WITH {CURRENT_POPULATION_CTE},{population_cells_cte('pop_fetches')}
SELECT COUNTRY AS country, YEAR AS year, column_name, nulls FROM (
    SELECT COUNTRY, YEAR,
           count(*) FILTER (WHERE CPRO IS NULL) AS CPRO, count(*) FILTER (WHERE CPRO_NAME IS NULL) AS CPRO_NAME,
           count(*) FILTER (WHERE MUN_NUMBER IS NULL) AS MUN_NUMBER, count(*) FILTER (WHERE MUN_NAME IS NULL) AS MUN_NAME,
           count(*) FILTER (WHERE POBLATION IS NULL) AS POBLATION, count(*) FILTER (WHERE MALE IS NULL) AS MALE,
           count(*) FILTER (WHERE FEMALE IS NULL) AS FEMALE
    FROM pop_clean GROUP BY ALL
) UNPIVOT (nulls FOR column_name IN (CPRO, CPRO_NAME, MUN_NUMBER, MUN_NAME, POBLATION, MALE, FEMALE))
"""

DISTINCT_COUNTS_SQL = f"""
WITH {BUILT_CTES}
SELECT COUNTRY, YEAR, count(DISTINCT CPRO_NAME) AS province_names, count(DISTINCT CPRO) AS provinces,
       count(DISTINCT (CPRO, MUN_NUMBER)) AS municipalities
FROM stage_population GROUP BY ALL
"""

ROW_FUNNEL_SQL = f"""
WITH {BUILT_CTES},
pop_all AS (
    SELECT c.country, len(c.f) > 7 AS over_long, p.*
    FROM pop_cells c LEFT JOIN pop_clean p ON p.LINE_ID = c.line_id
),
pop_steps AS (
    SELECT country,
           count(*) AS s1,
           count(*) FILTER (WHERE NOT over_long) AS s2,
           count(*) FILTER (WHERE NOT over_long AND MALE IS NOT NULL AND FEMALE IS NOT NULL) AS s3,
           count(*) FILTER (WHERE NOT over_long AND MALE IS NOT NULL AND FEMALE IS NOT NULL
                            AND MUN_NAME IS NOT NULL AND MUN_NUMBER IS NOT NULL) AS s4,
           count(*) FILTER (WHERE NOT over_long AND MALE IS NOT NULL AND FEMALE IS NOT NULL
                            AND MUN_NAME IS NOT NULL AND MUN_NUMBER IS NOT NULL
                            AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL) AS s5
    FROM pop_all GROUP BY country
),
sec_read AS (
    SELECT c.country, count(*) AS n,
           count(*) FILTER (WHERE {trim_u('r.provincias')} IS NOT NULL AND lower({trim_u('r.provincias')}) <> 'total nacional') AS k
    FROM sector_rows r JOIN current_delivery c ON c.fetch_id = r.fetch_id AND c.dataset = 'sector' GROUP BY c.country
),
dea_read AS (
    SELECT c.country, count(*) AS n,
           count(*) FILTER (WHERE {trim_u('r.provincias')} IS NOT NULL
                            AND lower({trim_u('r.provincias')}) NOT IN ('nacional', 'extranjero')) AS k
    FROM death_rows r JOIN current_delivery c ON c.fetch_id = r.fetch_id AND c.dataset = 'deaths' GROUP BY c.country
),
sec_grouped AS (SELECT COUNTRY AS country, count(*) AS g FROM stage_sector GROUP BY ALL)
SELECT country, 'population' AS dataset, CAST(step_no AS INTEGER) AS step_no, step, rows FROM (
    SELECT country, 1 AS step_no, 'read' AS step, s1 AS rows FROM pop_steps
    UNION ALL SELECT country, 2, 'parsed', s2 FROM pop_steps
    UNION ALL SELECT country, 3, 'sexes', s3 FROM pop_steps
    UNION ALL SELECT country, 4, 'municipality', s4 FROM pop_steps
    UNION ALL SELECT country, 5, 'province', s5 FROM pop_steps)
UNION ALL
SELECT country, 'sector', CAST(step_no AS INTEGER), step, rows FROM (
    SELECT country, 1 AS step_no, 'read' AS step, n AS rows FROM sec_read
    UNION ALL SELECT country, 2, 'excluded', k FROM sec_read
    UNION ALL SELECT s.country, 3, 'grouped', coalesce(g.g, 0) FROM sec_read s LEFT JOIN sec_grouped g USING (country))
UNION ALL
SELECT country, 'deaths', CAST(step_no AS INTEGER), step, rows FROM (
    SELECT country, 1 AS step_no, 'read' AS step, n AS rows FROM dea_read
    UNION ALL SELECT country, 2, 'excluded', k FROM dea_read)
"""

COUNT_POPULATION_DUPLICATES_SQL = f"""
WITH {BUILT_CTES},
keys AS (
    SELECT COUNTRY, CPRO, MUN_NUMBER, YEAR, count(*) AS n FROM pop_prep
    WHERE CPRO IS NOT NULL AND MUN_NUMBER IS NOT NULL AND YEAR IS NOT NULL
      AND POBLATION IS NOT NULL AND MALE IS NOT NULL AND FEMALE IS NOT NULL
    GROUP BY ALL
),
per_country AS (
    SELECT COUNTRY, CAST(sum(n - 1) AS BIGINT) AS duplicates, count(*) FILTER (WHERE n > 1) AS keys_repeated
    FROM keys GROUP BY COUNTRY
)
SELECT c.COUNTRY, coalesce(p.duplicates, 0) AS duplicates, coalesce(p.keys_repeated, 0) AS keys_repeated
FROM (SELECT DISTINCT COUNTRY FROM stage_population) c LEFT JOIN per_country p USING (COUNTRY)
"""

MUNICIPALITY_NAME_CHANGES_SQL = f"""
WITH {BUILT_CTES},
named AS (SELECT COUNTRY, CPRO, MUN_NUMBER, YEAR, {trim_u('nfc_normalize(MUN_NAME)')} AS NAME FROM stage_population),
per_name AS (
    SELECT COUNTRY, CPRO, MUN_NUMBER, NAME AS MUN_NAME, min(YEAR) AS first_year, max(YEAR) AS last_year, count(*) AS rows
    FROM named GROUP BY ALL
)
SELECT * FROM per_name
WHERE (COUNTRY, CPRO, MUN_NUMBER) IN (
    SELECT (COUNTRY, CPRO, MUN_NUMBER) FROM per_name GROUP BY COUNTRY, CPRO, MUN_NUMBER HAVING count(*) >= 2)
"""

PROVINCE_NAME_CONFLICTS_SQL = f"""
WITH {BUILT_CTES},
pairs AS (
    SELECT COUNTRY, CPRO, 'territory' AS source, {trim_u('CPRO_NAME')} AS CPRO_NAME FROM stage_territory
    UNION ALL SELECT COUNTRY, CPRO, 'population', {trim_u('CPRO_NAME')} FROM stage_population
    UNION ALL SELECT COUNTRY, CPRO, 'sector', {trim_u('CPRO_NAME')} FROM stage_sector
    UNION ALL SELECT COUNTRY, CPRO, 'deaths', {trim_u('CPRO_NAME')} FROM stage_deaths
),
counted AS (
    SELECT COUNTRY, CPRO, source, CPRO_NAME, count(*) AS rows FROM pairs
    WHERE CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL GROUP BY ALL
)
SELECT * FROM counted
WHERE (COUNTRY, CPRO) IN (
    SELECT (COUNTRY, CPRO) FROM counted GROUP BY COUNTRY, CPRO HAVING count(DISTINCT CPRO_NAME) >= 2)
"""

CHECK_TOTAL_EQUALS_PARTS_SQL = f"""
WITH {BUILT_CTES}
SELECT COUNTRY, CAST(CPRO AS INTEGER) AS CPRO, CAST(MUN_NUMBER AS INTEGER) AS MUN_NUMBER, CAST(YEAR AS INTEGER) AS YEAR,
       CAST(POPULATION_TOTAL AS INTEGER) AS POPULATION_TOTAL, CAST(MALE_TOTAL AS INTEGER) AS MALE_TOTAL,
       CAST(FEMALE_TOTAL AS INTEGER) AS FEMALE_TOTAL, POPULATION_TOTAL - MALE_TOTAL - FEMALE_TOTAL AS gap
FROM fact_population_municipality WHERE POPULATION_TOTAL <> MALE_TOTAL + FEMALE_TOTAL
"""

MUNICIPALITY_KEY_SQL = f"""
WITH {BUILT_CTES}
SELECT COUNTRY, CAST(CPRO AS INTEGER) AS CPRO, CAST(MUN_NUMBER AS INTEGER) AS MUN_NUMBER,
       CPRO * 1000 + MUN_NUMBER AS MUN_ID, MUN_NUMBER BETWEEN 0 AND 999 AS valid
FROM dim_municipality
"""

POPULATION_OUTLIERS_SQL = f"""
WITH {BUILT_CTES}
SELECT c.COUNTRY, CAST(c.CPRO AS INTEGER) AS CPRO, CAST(c.MUN_NUMBER AS INTEGER) AS MUN_NUMBER, CAST(c.YEAR AS INTEGER) AS YEAR,
       CAST(c.POPULATION_TOTAL AS INTEGER) AS POPULATION_TOTAL, CAST(p.POPULATION_TOTAL AS INTEGER) AS prev_total,
       c.POPULATION_TOTAL / p.POPULATION_TOTAL AS ratio
FROM fact_population_municipality c
JOIN fact_population_municipality p
  ON p.COUNTRY = c.COUNTRY AND p.CPRO = c.CPRO AND p.MUN_NUMBER = c.MUN_NUMBER AND p.YEAR = c.YEAR - 1
WHERE p.POPULATION_TOTAL > 0
  AND (c.POPULATION_TOTAL / p.POPULATION_TOTAL > 1.5 OR c.POPULATION_TOTAL / p.POPULATION_TOTAL < 1 / 1.5)
"""

POPULATION_TREND_SQL = f"""
WITH {BUILT_CTES},
fit AS (
    SELECT COUNTRY, CPRO, MUN_NUMBER, count(*) AS years, count(DISTINCT YEAR) AS dy,
           regr_slope(POPULATION_TOTAL, YEAR) AS slope, regr_intercept(POPULATION_TOTAL, YEAR) AS intercept,
           max(POPULATION_TOTAL) <> min(POPULATION_TOTAL) AS varies, regr_r2(POPULATION_TOTAL, YEAR) AS r2
    FROM fact_population_municipality GROUP BY ALL
)
SELECT COUNTRY, CAST(CPRO AS INTEGER) AS CPRO, CAST(MUN_NUMBER AS INTEGER) AS MUN_NUMBER, years, slope, intercept,
       intercept + slope * 2025 AS projection_2025, CASE WHEN varies THEN r2 END AS r2
FROM fit WHERE dy >= 5
"""

PARTITIONED_FACTS_SQL = f"""
WITH {LOADED_CTES}
SELECT 'fact_deaths' AS table_name, COUNTRY, YEAR, count(*) AS rows FROM l_fact_deaths GROUP BY ALL
UNION ALL SELECT 'fact_economic_sector', COUNTRY, YEAR, count(*) FROM l_fact_economic_sector GROUP BY ALL
UNION ALL SELECT 'fact_population_municipality', COUNTRY, YEAR, count(*) FROM l_fact_population_municipality GROUP BY ALL
"""


def _per_download_cte() -> str:
    """Every successful population download staged alone, collapsed by key with measure maxima."""
    return f"""{ALL_POPULATION_CTE},{population_cells_cte('pop_fetches')},
per_download AS (
    SELECT COUNTRY, TRY_CAST(CPRO AS BIGINT) AS CPRO, MUN_NUMBER, YEAR, FETCH_ID AS fetch_id,
           max(POBLATION) AS POPULATION_TOTAL, max(MALE) AS MALE_TOTAL, max(FEMALE) AS FEMALE_TOTAL
    FROM pop_clean
    WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL AND MUN_NUMBER IS NOT NULL
      AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL AND POBLATION IS NOT NULL AND YEAR IS NOT NULL
    GROUP BY ALL
),
ordered AS (SELECT d.*, f.requested_at FROM per_download d JOIN fetch_log f USING (fetch_id))"""


MERGE_POPULATION_REVISIONS_SQL = f"""
WITH {_per_download_cte()},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY COUNTRY, CPRO, MUN_NUMBER, YEAR ORDER BY requested_at DESC, fetch_id DESC) AS rn
    FROM ordered
)
SELECT COUNTRY, CAST(CPRO AS INTEGER) AS CPRO, CAST(MUN_NUMBER AS INTEGER) AS MUN_NUMBER, CAST(YEAR AS INTEGER) AS YEAR,
       CAST(POPULATION_TOTAL AS INTEGER) AS POPULATION_TOTAL, CAST(MALE_TOTAL AS INTEGER) AS MALE_TOTAL,
       CAST(FEMALE_TOTAL AS INTEGER) AS FEMALE_TOTAL, fetch_id
FROM ranked WHERE rn = 1
"""

POPULATION_REVISIONS_SQL = f"""
WITH {_per_download_cte()},
editions AS (
    SELECT country, file_name,
           arg_min(fetch_id, (requested_at, fetch_id)) AS first_fetch_id,
           arg_max(fetch_id, (requested_at, fetch_id)) AS current_fetch_id
    FROM fetch_log WHERE http_status = 200 AND dataset = 'population'
    GROUP BY ALL HAVING count(*) >= 2
),
o AS (SELECT d.*, e.first_fetch_id, e.current_fetch_id FROM per_download d JOIN editions e ON d.fetch_id = e.first_fetch_id),
n AS (SELECT d.*, e.first_fetch_id, e.current_fetch_id FROM per_download d JOIN editions e ON d.fetch_id = e.current_fetch_id)
SELECT coalesce(o.COUNTRY, n.COUNTRY) AS COUNTRY, CAST(coalesce(o.YEAR, n.YEAR) AS INTEGER) AS YEAR,
       CAST(coalesce(o.CPRO, n.CPRO) AS INTEGER) AS CPRO, CAST(coalesce(o.MUN_NUMBER, n.MUN_NUMBER) AS INTEGER) AS MUN_NUMBER,
       CAST(o.POPULATION_TOTAL AS INTEGER) AS old_total, CAST(n.POPULATION_TOTAL AS INTEGER) AS new_total,
       CAST(o.MALE_TOTAL AS INTEGER) AS old_male, CAST(n.MALE_TOTAL AS INTEGER) AS new_male,
       CAST(o.FEMALE_TOTAL AS INTEGER) AS old_female, CAST(n.FEMALE_TOTAL AS INTEGER) AS new_female,
       coalesce(o.first_fetch_id, n.first_fetch_id) AS first_fetch_id,
       coalesce(o.current_fetch_id, n.current_fetch_id) AS current_fetch_id
FROM o FULL OUTER JOIN n
  ON o.COUNTRY = n.COUNTRY AND o.CPRO = n.CPRO AND o.MUN_NUMBER = n.MUN_NUMBER AND o.YEAR = n.YEAR
 AND o.first_fetch_id = n.first_fetch_id
WHERE o.POPULATION_TOTAL IS DISTINCT FROM n.POPULATION_TOTAL OR o.MALE_TOTAL IS DISTINCT FROM n.MALE_TOTAL
   OR o.FEMALE_TOTAL IS DISTINCT FROM n.FEMALE_TOTAL
"""


def _fact_as_of(condition: str) -> str:
    """The population fact built from attempts matching ``condition``."""
    return f"""
asof_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT f.*, row_number() OVER (PARTITION BY country, file_name ORDER BY requested_at DESC, fetch_id DESC) AS rn
        FROM fetch_log f WHERE http_status = 200 AND {condition})
    WHERE rn = 1
),
asof_fetches AS (SELECT fetch_id, country, file_name FROM asof_current WHERE dataset = 'population'),
{population_cells_cte('asof_fetches').strip().replace('pop_cells', 'asof_cells').replace('pop_clean', 'asof_clean')},
asof_fact AS (
    SELECT COUNTRY, CAST(TRY_CAST(CPRO AS BIGINT) AS INTEGER) AS CPRO, CAST(MUN_NUMBER AS INTEGER) AS MUN_NUMBER,
           CAST(YEAR AS INTEGER) AS YEAR, CAST(max(POBLATION) AS INTEGER) AS POPULATION_TOTAL,
           CAST(max(MALE) AS INTEGER) AS MALE_TOTAL, CAST(max(FEMALE) AS INTEGER) AS FEMALE_TOTAL
    FROM asof_clean
    WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL AND MUN_NUMBER IS NOT NULL
      AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL AND POBLATION IS NOT NULL AND YEAR IS NOT NULL
    GROUP BY COUNTRY, TRY_CAST(CPRO AS BIGINT), MUN_NUMBER, YEAR
)"""


POPULATION_AS_OF_SQL = (
    "WITH "
    + _fact_as_of("requested_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'").strip()
    + "\nSELECT * FROM asof_fact"
)

INCREMENTAL_LOAD_SQL = (
    "WITH "
    + _fact_as_of("requested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'").strip().replace("asof_", "old_")
    + ",\n"
    + _fact_as_of("TRUE").strip().replace("asof_", "new_")
    + """,
diff AS (
    SELECT COUNTRY, YEAR FROM (SELECT * FROM old_fact EXCEPT ALL SELECT * FROM new_fact)
    UNION SELECT COUNTRY, YEAR FROM (SELECT * FROM new_fact EXCEPT ALL SELECT * FROM old_fact)
)
SELECT d.COUNTRY, d.YEAR,
       (SELECT count(*) FROM old_fact o WHERE o.COUNTRY = d.COUNTRY AND o.YEAR = d.YEAR) AS rows_before,
       (SELECT count(*) FROM new_fact n WHERE n.COUNTRY = d.COUNTRY AND n.YEAR = d.YEAR) AS rows_after
FROM diff d
"""
)

DUPLICATE_DELIVERIES_SQL = """
WITH ok AS (SELECT fetch_id, country, file_name, requested_at FROM fetch_log WHERE http_status = 200),
content AS (
    SELECT fetch_id, list(line_no::VARCHAR || chr(1) || coalesce(line, chr(2)) ORDER BY line_no, line) AS c, count(*) AS rows
    FROM population_lines GROUP BY fetch_id
    UNION ALL
    SELECT fetch_id, list(line_no::VARCHAR || chr(1) || coalesce(provincias, chr(2)) || chr(1) || coalesce(sector, chr(2))
                          || chr(1) || coalesce(periodo, chr(2)) || chr(1) || coalesce(total, chr(2)) ORDER BY line_no, provincias, sector, periodo, total), count(*)
    FROM sector_rows GROUP BY fetch_id
    UNION ALL
    SELECT fetch_id, list(line_no::VARCHAR || chr(1) || coalesce(causa, chr(2)) || chr(1) || coalesce(sexo, chr(2))
                          || chr(1) || coalesce(provincias, chr(2)) || chr(1) || coalesce(periodo, chr(2)) || chr(1)
                          || coalesce(total, chr(2)) ORDER BY line_no, causa, sexo, provincias, periodo, total), count(*)
    FROM death_rows GROUP BY fetch_id
),
d AS (SELECT ok.*, content.c, content.rows FROM ok JOIN content USING (fetch_id)),
pairs AS (
    SELECT a.fetch_id, a.country, a.file_name, b.fetch_id AS same_as, a.rows,
           row_number() OVER (PARTITION BY a.fetch_id ORDER BY b.requested_at, b.fetch_id) AS rn
    FROM d a JOIN d b ON a.country = b.country AND a.file_name = b.file_name AND a.c = b.c
     AND (b.requested_at < a.requested_at OR (b.requested_at = a.requested_at AND b.fetch_id < a.fetch_id))
)
SELECT fetch_id, country, file_name, same_as, rows FROM pairs WHERE rn = 1
"""

LAND_RAW_EXTRACTS_SQL = f"""
WITH {CURRENT_DELIVERY_CTE},
pop AS (
    SELECT c.country, c.file_name, c.fetch_id, l.line_no, string_split(l.line, ';') AS f
    FROM population_lines l JOIN current_delivery c ON c.fetch_id = l.fetch_id AND c.dataset = 'population'
),
pop_log AS (
    SELECT country, file_name, fetch_id,
           count(*) FILTER (WHERE NOT (line_no >= 3 AND len(f) > 7)) AS lines_written,
           count(*) FILTER (WHERE line_no >= 3 AND len(f) > 7) AS quarantined,
           CAST(coalesce(sum(len(list_filter(f, lambda x: x = '')) + greatest(7 - len(f), 0))
                FILTER (WHERE line_no >= 3 AND len(f) <= 7), 0) AS BIGINT) AS missing_cells
    FROM pop GROUP BY ALL
),
sec_log AS (
    SELECT c.country, c.file_name, c.fetch_id, count(r.row_id) + 1 AS lines_written, 0 AS quarantined,
           CAST(coalesce(sum((coalesce(provincias, '') = '')::INT + (coalesce(sector, '') = '')::INT
                + (coalesce(periodo, '') = '')::INT + (coalesce(total, '') = '')::INT), 0) AS BIGINT) AS missing_cells
    FROM current_delivery c LEFT JOIN sector_rows r ON r.fetch_id = c.fetch_id
    WHERE c.dataset = 'sector' GROUP BY ALL
),
dea_log AS (
    SELECT c.country, c.file_name, c.fetch_id, count(r.row_id) + 1 AS lines_written, 0 AS quarantined,
           CAST(coalesce(sum((coalesce(causa, '') = '')::INT + (coalesce(sexo, '') = '')::INT + (coalesce(provincias, '') = '')::INT
                + (coalesce(periodo, '') = '')::INT + (coalesce(total, '') = '')::INT), 0) AS BIGINT) AS missing_cells
    FROM current_delivery c LEFT JOIN death_rows r ON r.fetch_id = c.fetch_id
    WHERE c.dataset = 'deaths' GROUP BY ALL
)
SELECT * FROM pop_log UNION ALL SELECT * FROM sec_log UNION ALL SELECT * FROM dea_log
"""

STREAM_STAGE_POPULATION_SQL = f"""
WITH {ALL_POPULATION_CTE},{population_cells_cte('pop_fetches')}
SELECT * FROM pop_clean
WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL
  AND MUN_NUMBER IS NOT NULL AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL
"""

STREAM_FETCH_FAILURES_SQL = """
SELECT country, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (WHERE http_status IS NULL) AS timeouts
FROM fetch_log GROUP BY ALL
"""

STREAM_POPULATION_UPSERT_SQL = MERGE_POPULATION_REVISIONS_SQL

STREAM_LATE_REVISIONS_SQL = """
WITH ok AS (SELECT fetch_id, country, file_name, requested_at FROM fetch_log WHERE http_status = 200 AND dataset = 'population'),
pairs AS (
    SELECT fetch_id, country, file_name,
           lag(fetch_id) OVER w AS previous_fetch_id,
           (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w)) / 86400000000.0 AS days_after
    FROM ok WINDOW w AS (PARTITION BY country, file_name ORDER BY requested_at, fetch_id)
),
p AS (SELECT * FROM pairs WHERE previous_fetch_id IS NOT NULL),
a AS (SELECT p.fetch_id, l.line_no, l.line FROM p JOIN population_lines l ON l.fetch_id = p.fetch_id),
b AS (SELECT p.fetch_id, l.line_no, l.line FROM p JOIN population_lines l ON l.fetch_id = p.previous_fetch_id),
changed AS (
    SELECT coalesce(a.fetch_id, b.fetch_id) AS fetch_id, count(DISTINCT coalesce(a.line_no, b.line_no)) AS n
    FROM a FULL OUTER JOIN b ON a.fetch_id = b.fetch_id AND a.line_no = b.line_no
    WHERE a.line IS DISTINCT FROM b.line GROUP BY 1
)
SELECT p.fetch_id, p.country, p.file_name, p.previous_fetch_id, p.days_after, coalesce(changed.n, 0) AS changed_lines
FROM p LEFT JOIN changed USING (fetch_id)
"""

DATA_QUALITY_SCORECARD_SQL = f"""
WITH {CHECK_CTES},
{population_cells_cte('pop_fetches').strip().replace('pop_cells', 'q_cells').replace('pop_clean', 'q_clean')},
expected AS (
    SELECT 'pobmun' || y || '.csv' AS file_name FROM range(2008, 2025) t(y)
    UNION ALL SELECT 'economic_sector_province.csv' UNION ALL SELECT 'death_causes_province.csv'
),
countries AS (SELECT DISTINCT country FROM fetch_log),
missing AS (
    SELECT c.country, count(*) AS n FROM countries c CROSS JOIN expected e
    WHERE NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.country = c.country AND f.file_name = e.file_name AND f.http_status = 200)
    GROUP BY 1
),
quarantined AS (SELECT country, count(*) AS n FROM q_cells WHERE len(f) > 7 GROUP BY 1),
imputed AS (
    SELECT country, count(*) AS n FROM (
        SELECT country FROM sector_imp WHERE v IS NULL UNION ALL SELECT country FROM deaths_imp WHERE v IS NULL)
    GROUP BY 1
),
dups AS (
    SELECT COUNTRY AS country, sum(n - 1) AS n FROM (
        SELECT COUNTRY, CPRO, MUN_NUMBER, YEAR, count(*) AS n FROM pop_prep
        WHERE CPRO IS NOT NULL AND MUN_NUMBER IS NOT NULL AND YEAR IS NOT NULL
          AND POBLATION IS NOT NULL AND MALE IS NOT NULL AND FEMALE IS NOT NULL GROUP BY ALL)
    GROUP BY 1
),
parts AS (
    SELECT COUNTRY AS country, count(*) AS n FROM fact_population_municipality
    WHERE POPULATION_TOTAL <> MALE_TOTAL + FEMALE_TOTAL GROUP BY 1
)
SELECT c.country,
       (SELECT count(*) FROM fetch_log f WHERE f.country = c.country AND f.http_status IS DISTINCT FROM 200) AS failed_attempts,
       coalesce((SELECT n FROM missing m WHERE m.country = c.country), 0) AS missing_files,
       coalesce((SELECT n FROM quarantined q WHERE q.country = c.country), 0) AS quarantined_lines,
       coalesce((SELECT n FROM imputed i WHERE i.country = c.country), 0) AS imputed_values,
       CAST(coalesce((SELECT n FROM dups d WHERE d.country = c.country), 0) AS BIGINT) AS population_duplicates,
       CAST(coalesce((SELECT sum(violations) FROM pk_violations v WHERE v.country = c.country), 0) AS BIGINT) AS key_violations,
       CAST(coalesce((SELECT sum(orphans) FROM fk_orphans v WHERE v.country = c.country), 0) AS BIGINT) AS orphans,
       CAST(coalesce((SELECT sum(violations) FROM column_violations v WHERE v.country = c.country), 0) AS BIGINT) AS column_violations,
       coalesce((SELECT n FROM parts p WHERE p.country = c.country), 0) AS parts_mismatches,
       c.country IN (SELECT COUNTRY FROM loaded) AS loaded
FROM countries c
"""
