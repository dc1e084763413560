"""Independent DuckDB SQL stating the results of the staging queries, used to test the Spark plans.

Fragments are common table expressions that later statements reuse; each ``*_SQL`` constant
is a standalone query over the landing tables registered as views under their own names.
"""

from statmart.sources.deliveries_sql import CURRENT_DELIVERY_CTE

# Unicode white space, as Python's str.strip() removes it.
WS = r"[\s\x{0b}\x{85}\p{Z}]"


def trim_u(x: str) -> str:
    """SQL text: trim Unicode white space from both ends."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def int_cell(x: str) -> str:
    """SQL text: trim, delete '.' and white space, then digits only, else NULL."""
    s = f"regexp_replace({trim_u(x)}, '[.]|{WS}', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def count_cell(x: str) -> str:
    """SQL text: trim, delete '.', then digits only, else NULL."""
    s = f"replace({trim_u(x)}, '.', '')"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def share_cell(x: str) -> str:
    """SQL text: digits with '.' thousands groups and ',' decimals, else NULL."""
    s = trim_u(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]+([.][0-9]{{3}})*(,[0-9]+)?') "
        f"THEN TRY_CAST(replace(replace({s}, '.', ''), ',', '.') AS DOUBLE) END)"
    )


def name_cell(x: str) -> str:
    """SQL text: empty is NULL, else ',' '(' ')' deleted."""
    return f"(CASE WHEN {x} = '' THEN NULL ELSE replace(replace(replace({x}, ',', ''), '(', ''), ')', '') END)"


def pad2(x: str) -> str:
    return f"(CASE WHEN length({x}) < 2 THEN lpad({x}, 2, '0') ELSE {x} END)"


def code_of(n: str) -> str:
    """SQL text: province code from an integer: // 10 once if 100 or more, padded to 2."""
    return pad2(f"CAST(CASE WHEN {n} >= 100 THEN {n} // 10 ELSE {n} END AS VARCHAR)")


LABEL = r"^\s*(\d{1,2})\s*[-–:]*\s*(.+?)\s*$"


def label_code(x: str) -> str:
    code = f"regexp_extract({x}, '{LABEL}', 1)"
    return f"(CASE WHEN regexp_matches({x}, '{LABEL}') THEN {pad2(code)} END)"


def label_name(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{LABEL}') THEN regexp_extract({x}, '{LABEL}', 2) END)"


YEAR_OF_FILE = "TRY_CAST(NULLIF(regexp_extract(file_name, '[0-9]+'), '') AS BIGINT)"


def population_cells_cte(fetches: str) -> str:
    """Cleaned population data lines (before drops) of the downloads in CTE ``fetches``."""
    return f"""
pop_cells AS (
    SELECT l.line_id, l.fetch_id, l.line_no, l.line, c.country, c.file_name,
           {YEAR_OF_FILE.replace('file_name', 'c.file_name')} AS year,
           string_split(l.line, ';') AS f
    FROM population_lines l JOIN {fetches} c USING (fetch_id)
    WHERE l.line_no >= 3
),
pop_clean AS (
    SELECT country AS COUNTRY,
           {code_of(int_cell('f[1]'))} AS CPRO,
           {name_cell('f[2]')} AS CPRO_NAME,
           {int_cell('f[3]')} AS MUN_NUMBER,
           {name_cell('f[4]')} AS MUN_NAME,
           {int_cell('f[5]')} AS POBLATION,
           {int_cell('f[6]')} AS MALE,
           {int_cell('f[7]')} AS FEMALE,
           year AS YEAR, line_id AS LINE_ID, fetch_id AS FETCH_ID
    FROM pop_cells WHERE len(f) <= 7
)"""


CURRENT_POPULATION_CTE = f"""{CURRENT_DELIVERY_CTE},
pop_fetches AS (SELECT fetch_id, country, file_name FROM current_delivery WHERE dataset = 'population')"""

ALL_POPULATION_CTE = """
pop_fetches AS (SELECT fetch_id, country, file_name FROM fetch_log
                WHERE http_status = 200 AND dataset = 'population')"""

POPULATION_COLUMNS = "COUNTRY, CPRO, CPRO_NAME, MUN_NUMBER, MUN_NAME, POBLATION, MALE, FEMALE, YEAR, LINE_ID"

STAGED_POPULATION_CTE = f"""{CURRENT_POPULATION_CTE},{population_cells_cte('pop_fetches')},
stage_population AS (
    SELECT {POPULATION_COLUMNS} FROM pop_clean
    WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL
      AND MUN_NUMBER IS NOT NULL AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL
)"""

STAGE_POPULATION_SQL = f"WITH {STAGED_POPULATION_CTE} SELECT * FROM stage_population"

PARSE_POPULATION_LINES_SQL = f"""
WITH {ALL_POPULATION_CTE},
cells AS (
    SELECT l.line_id, l.fetch_id, c.country, CAST({YEAR_OF_FILE.replace('file_name', 'c.file_name')} AS INTEGER) AS year,
           l.line_no, string_split(l.line, ';') AS f
    FROM population_lines l JOIN pop_fetches c USING (fetch_id) WHERE l.line_no >= 3
)
SELECT line_id, fetch_id, country, year, line_no, CAST(len(f) AS INTEGER) AS n_fields, len(f) > 7 AS over_long,
       f[1] AS c1, f[2] AS c2, f[3] AS c3, f[4] AS c4, f[5] AS c5, f[6] AS c6, f[7] AS c7
FROM cells
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {ALL_POPULATION_CTE}
SELECT l.line_id, l.fetch_id, c.country, c.file_name, l.line_no,
       CAST(len(string_split(l.line, ';')) AS INTEGER) AS n_fields, l.line
FROM population_lines l JOIN pop_fetches c USING (fetch_id)
WHERE l.line_no >= 3 AND len(string_split(l.line, ';')) > 7
"""

REPAIR_INFLATED_CODES_SQL = f"""
WITH {CURRENT_POPULATION_CTE},
pop_cells AS (
    SELECT l.line_id, c.country, {YEAR_OF_FILE.replace('file_name', 'c.file_name')} AS year, string_split(l.line, ';') AS f
    FROM population_lines l JOIN pop_fetches c USING (fetch_id) WHERE l.line_no >= 3
),
raw_codes AS (
    SELECT *, {int_cell('f[1]')} AS cpro_n, {int_cell('f[3]')} AS mun_n FROM pop_cells WHERE len(f) <= 7
),
pop_clean AS (
    SELECT country AS COUNTRY,
           {code_of('(CASE WHEN cpro_n >= 10 AND cpro_n % 10 = 0 THEN cpro_n // 10 ELSE cpro_n END)')} AS CPRO,
           {name_cell('f[2]')} AS CPRO_NAME,
           CASE WHEN year IN (2009, 2016) THEN mun_n // 10 ELSE mun_n END AS MUN_NUMBER,
           {name_cell('f[4]')} AS MUN_NAME,
           {int_cell('f[5]')} AS POBLATION, {int_cell('f[6]')} AS MALE, {int_cell('f[7]')} AS FEMALE,
           year AS YEAR, line_id AS LINE_ID
    FROM raw_codes
)
SELECT * FROM pop_clean
WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL
  AND MUN_NUMBER IS NOT NULL AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL
"""

STAGED_TERRITORY_CTE = f"""
stage_territory AS (
    SELECT country AS COUNTRY,
           {int_cell('codauto')} AS CODAUTO,
           replace(replace(replace(codauto_name, ',', ''), '(', ''), ')', '') AS CODAUTO_NAME,
           CASE WHEN {int_cell('cpro')} IS NOT NULL THEN {code_of(int_cell('cpro'))} END AS CPRO,
           replace(replace(replace(cpro_name, ',', ''), '(', ''), ')', '') AS CPRO_NAME,
           row_id AS ROW_ID
    FROM territory_rows
)"""

STAGE_TERRITORY_SQL = f"WITH {STAGED_TERRITORY_CTE} SELECT * FROM stage_territory"

FILL_PROVINCE_FROM_LOOKUP_SQL = f"""
WITH {CURRENT_POPULATION_CTE},{population_cells_cte('pop_fetches')},{STAGED_TERRITORY_CTE},
lookup AS (
    SELECT COUNTRY, CPRO, arg_min(CPRO_NAME, ROW_ID) AS LNAME
    FROM stage_territory WHERE CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT * FROM pop_clean
    WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL AND MUN_NUMBER IS NOT NULL
),
filled AS (
    SELECT k.* REPLACE (
        CASE WHEN k.CPRO_NAME IS NULL OR {trim_u('k.CPRO_NAME')} = '' THEN l.LNAME ELSE k.CPRO_NAME END AS CPRO_NAME)
    FROM kept k LEFT JOIN lookup l ON l.COUNTRY = k.COUNTRY AND l.CPRO = k.CPRO
)
SELECT {POPULATION_COLUMNS} FROM filled WHERE CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL
"""


def _imputed_cte(name: str, rows: str, value: str, groups: str) -> str:
    """Two-level mean imputation within each country, then half-even rounding."""
    return f"""
{name}_v AS (SELECT *, {value} AS v FROM {rows}),
{name}_g AS (
    SELECT country, {groups}, avg(v) AS gm FROM {name}_v
    WHERE {' AND '.join(g.strip() + ' IS NOT NULL' for g in groups.split(','))}
    GROUP BY ALL HAVING count(v) > 0
),
{name}_f1 AS (
    SELECT x.*, g.gm, coalesce(x.v, g.gm) AS v1
    FROM {name}_v x LEFT JOIN {name}_g g USING (country, {groups})
),
{name}_c AS (SELECT country, avg(v1) AS cm FROM {name}_f1 GROUP BY country),
{name} AS (
    SELECT f.*, c.cm,
           CASE WHEN f.v IS NOT NULL THEN 'observed' WHEN f.gm IS NOT NULL THEN 'group'
                WHEN c.cm IS NOT NULL THEN 'country' ELSE 'none' END AS level,
           CASE WHEN f.v IS NULL THEN coalesce(f.gm, c.cm) END AS fill,
           CAST(round_even(coalesce(f.v1, c.cm), 0) AS BIGINT) AS imputed_total
    FROM {name}_f1 f LEFT JOIN {name}_c c USING (country)
)"""


SECTOR_ROWS_CTE = f"""{CURRENT_DELIVERY_CTE},
sector_kept AS (
    SELECT r.*, c.country, {trim_u('r.provincias')} AS label
    FROM sector_rows r JOIN current_delivery c ON c.fetch_id = r.fetch_id AND c.dataset = 'sector'
    WHERE {trim_u('r.provincias')} IS NOT NULL AND lower({trim_u('r.provincias')}) <> 'total nacional'
),{_imputed_cte('sector_imp', 'sector_kept', share_cell('total'), 'label')}"""

STAGED_SECTOR_CTE = f"""{SECTOR_ROWS_CTE},
sector_keyed AS (
    SELECT country AS COUNTRY, {label_code('label')} AS CPRO, {label_name('label')} AS CPRO_NAME,
           sector AS ECONOMIC_SECTOR,
           CASE WHEN regexp_full_match({trim_u('periodo')}, '[0-9]{{4}}T[1-4]')
                THEN CAST(substr({trim_u('periodo')}, 1, 4) AS BIGINT) END AS YEAR,
           imputed_total AS TOTAL
    FROM sector_imp
),
stage_sector AS (
    SELECT COUNTRY, CPRO, CPRO_NAME, ECONOMIC_SECTOR, YEAR, avg(TOTAL) AS TOTAL
    FROM sector_keyed
    WHERE COUNTRY IS NOT NULL AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL
      AND ECONOMIC_SECTOR IS NOT NULL AND YEAR IS NOT NULL
    GROUP BY ALL
)"""

STAGE_SECTOR_SQL = f"WITH {STAGED_SECTOR_CTE} SELECT * FROM stage_sector"

DEATH_ROWS_CTE = f"""
deaths_kept AS (
    SELECT r.*, c.country, {trim_u('r.provincias')} AS label
    FROM death_rows r JOIN current_delivery c ON c.fetch_id = r.fetch_id AND c.dataset = 'deaths'
    WHERE {trim_u('r.provincias')} IS NOT NULL
      AND lower({trim_u('r.provincias')}) NOT IN ('nacional', 'extranjero')
),{_imputed_cte('deaths_imp', 'deaths_kept', count_cell('total'), 'label, causa')}"""

STAGED_DEATHS_CTE = f"""{DEATH_ROWS_CTE},
stage_deaths AS (
    SELECT country AS COUNTRY, sexo AS SEX,
           CASE WHEN regexp_full_match({trim_u('periodo')}, '[0-9]+') THEN TRY_CAST({trim_u('periodo')} AS BIGINT) END AS YEAR,
           imputed_total AS TOTAL, {label_code('label')} AS CPRO, {label_name('label')} AS CPRO_NAME,
           CASE WHEN regexp_matches({trim_u('causa')}, '{WS}{{2,}}')
                THEN regexp_extract({trim_u('causa')}, '^(.*?){WS}{{2,}}', 1) ELSE {trim_u('causa')} END AS DEATH_CAUSE_CODE,
           CASE WHEN regexp_matches({trim_u('causa')}, '{WS}{{2,}}')
                THEN regexp_extract({trim_u('causa')}, '^.*?{WS}{{2,}}(.*)$', 1) END AS DEATH_CAUSE_NAME,
           row_id AS ROW_ID
    FROM deaths_imp
)"""

STAGE_DEATHS_SQL = f"WITH {CURRENT_DELIVERY_CTE},{STAGED_DEATHS_CTE} SELECT * FROM stage_deaths"

IMPUTATION_AUDIT_SQL = f"""
WITH {SECTOR_ROWS_CTE},{DEATH_ROWS_CTE}
SELECT 'sector' AS dataset, row_id, country, label, level, fill, imputed_total AS value FROM sector_imp WHERE v IS NULL
UNION ALL
SELECT 'deaths', row_id, country, label, level, fill, imputed_total FROM deaths_imp WHERE v IS NULL
"""
