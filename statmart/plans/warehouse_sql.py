"""Independent DuckDB SQL stating the results of the warehouse tables, checks and gate, used to test the Spark plans.

The built tables are CTEs over the staging CTEs of :mod:`statmart.plans.staging_sql`; checks
are generated from the table declarations of :mod:`statmart.plans.warehouse`.
"""

from statmart.plans.staging_sql import (
    STAGED_SECTOR_CTE,
    STAGED_TERRITORY_CTE,
    population_cells_cte,
    trim_u,
)
from statmart.plans.staging_sql import POPULATION_COLUMNS as _POP
from statmart.plans.staging_sql import STAGED_DEATHS_CTE as _DEATHS
from statmart.plans.warehouse import INT, TABLES, TEXT



def _txt(c: str) -> str:
    return f"coalesce({trim_u(c)}, '')"


# All four staging tables as CTEs (current delivery CTE included once, by the sector CTE).
STAGING_CTES = f"""{STAGED_SECTOR_CTE},{_DEATHS},
pop_fetches AS (SELECT fetch_id, country, file_name FROM current_delivery WHERE dataset = 'population'),
{population_cells_cte('pop_fetches').strip()},
stage_population AS (
    SELECT {_POP} FROM pop_clean
    WHERE MALE IS NOT NULL AND FEMALE IS NOT NULL AND MUN_NAME IS NOT NULL
      AND MUN_NUMBER IS NOT NULL AND CPRO IS NOT NULL AND CPRO_NAME IS NOT NULL
),{STAGED_TERRITORY_CTE}"""

BUILT_CTES = f"""{STAGING_CTES},
terr_prep AS (
    SELECT COUNTRY, TRY_CAST(CODAUTO AS BIGINT) AS CODAUTO, {_txt('CODAUTO_NAME')} AS CODAUTO_NAME,
           TRY_CAST(CPRO AS BIGINT) AS CPRO, {_txt('CPRO_NAME')} AS CPRO_NAME, ROW_ID
    FROM stage_territory
),
dim_autonomy AS (SELECT DISTINCT COUNTRY, CODAUTO, CODAUTO_NAME FROM terr_prep WHERE CODAUTO IS NOT NULL),
dim_province AS (
    SELECT COUNTRY, CPRO, arg_min(CODAUTO, ROW_ID) AS CODAUTO, arg_min(CPRO_NAME, ROW_ID) AS CPRO_NAME
    FROM terr_prep WHERE CPRO IS NOT NULL AND CODAUTO IS NOT NULL GROUP BY COUNTRY, CPRO
),
dim_time AS (
    SELECT DISTINCT COUNTRY, YEAR FROM (
        SELECT COUNTRY, YEAR FROM stage_population UNION ALL
        SELECT COUNTRY, YEAR FROM stage_sector UNION ALL
        SELECT COUNTRY, YEAR FROM stage_deaths) WHERE YEAR IS NOT NULL
),
dim_sex AS (SELECT DISTINCT COUNTRY, {_txt('SEX')} AS SEX FROM stage_deaths),
deaths_prep AS (
    SELECT COUNTRY, {_txt('SEX')} AS SEX, YEAR, TOTAL, TRY_CAST(CPRO AS BIGINT) AS CPRO,
           {_txt('DEATH_CAUSE_CODE')} AS DEATH_CAUSE_CODE, {_txt('DEATH_CAUSE_NAME')} AS DEATH_CAUSE_NAME, ROW_ID
    FROM stage_deaths
),
dim_death_cause AS (
    SELECT COUNTRY, DEATH_CAUSE_CODE, arg_min(DEATH_CAUSE_NAME, ROW_ID) AS DEATH_CAUSE_NAME
    FROM deaths_prep GROUP BY COUNTRY, DEATH_CAUSE_CODE
),
dim_economic_sector AS (SELECT DISTINCT COUNTRY, {_txt('ECONOMIC_SECTOR')} AS ECONOMIC_SECTOR FROM stage_sector),
pop_prep AS (
    SELECT COUNTRY, TRY_CAST(CPRO AS BIGINT) AS CPRO, MUN_NUMBER, {_txt('MUN_NAME')} AS MUN_NAME,
           POBLATION, MALE, FEMALE, YEAR, LINE_ID
    FROM stage_population
),
dim_municipality AS (
    SELECT COUNTRY, CPRO, MUN_NUMBER, first(MUN_NAME ORDER BY YEAR, LINE_ID) AS MUN_NAME
    FROM pop_prep WHERE CPRO IS NOT NULL AND MUN_NUMBER IS NOT NULL GROUP BY COUNTRY, CPRO, MUN_NUMBER
),
fact_deaths AS (
    SELECT COUNTRY, CPRO, YEAR, SEX, DEATH_CAUSE_CODE, TOTAL AS TOTAL_DEATHS FROM deaths_prep
    WHERE CPRO IS NOT NULL AND YEAR IS NOT NULL AND TOTAL IS NOT NULL
),
fact_economic_sector AS (
    SELECT COUNTRY, TRY_CAST(CPRO AS BIGINT) AS CPRO, YEAR, {_txt('ECONOMIC_SECTOR')} AS ECONOMIC_SECTOR,
           TOTAL AS TOTAL_VALUE
    FROM stage_sector WHERE CPRO IS NOT NULL AND YEAR IS NOT NULL AND TOTAL IS NOT NULL
),
fact_population_municipality AS (
    SELECT COUNTRY, CPRO, MUN_NUMBER, YEAR, max(POBLATION) AS POPULATION_TOTAL,
           max(MALE) AS MALE_TOTAL, max(FEMALE) AS FEMALE_TOTAL
    FROM pop_prep
    WHERE CPRO IS NOT NULL AND MUN_NUMBER IS NOT NULL AND YEAR IS NOT NULL
      AND POBLATION IS NOT NULL AND MALE IS NOT NULL AND FEMALE IS NOT NULL
    GROUP BY COUNTRY, CPRO, MUN_NUMBER, YEAR
)"""


def _select_declared(table: str) -> str:
    t = next(t for t in TABLES if t.name == table)
    cols = ", ".join(f"CAST({c.name} AS INTEGER) AS {c.name}" if c.type == INT else c.name for c in t.columns)
    return f"SELECT {cols} FROM {table}"


def built_table_sql(table: str) -> str:
    return f"WITH {BUILT_CTES} {_select_declared(table)}"


DIM_AUTONOMY_SQL = built_table_sql("dim_autonomy")
DIM_PROVINCE_SQL = built_table_sql("dim_province")
DIM_TIME_SQL = built_table_sql("dim_time")
DIM_SEX_SQL = built_table_sql("dim_sex")
DIM_DEATH_CAUSE_SQL = built_table_sql("dim_death_cause")
DIM_ECONOMIC_SECTOR_SQL = built_table_sql("dim_economic_sector")
DIM_MUNICIPALITY_SQL = built_table_sql("dim_municipality")
FACT_DEATHS_SQL = built_table_sql("fact_deaths")
FACT_ECONOMIC_SECTOR_SQL = built_table_sql("fact_economic_sector")
FACT_POPULATION_SQL = built_table_sql("fact_population_municipality")


def _pk_sql() -> str:
    parts = []
    for t in TABLES:
        keys = ", ".join(["COUNTRY", *t.primary_key])
        parts.append(
            f"SELECT COUNTRY AS country, '{t.name}' AS table_name, CAST(sum(n - 1) AS BIGINT) AS violations "
            f"FROM (SELECT {keys}, count(*) AS n FROM {t.name} GROUP BY ALL HAVING count(*) > 1) GROUP BY COUNTRY"
        )
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for t in TABLES:
        for fk in t.foreign_keys:
            cond = " AND ".join(f"p.{k} = c.{k}" for k in ["COUNTRY", *fk.columns])
            parts.append(
                f"SELECT c.COUNTRY AS country, '{t.name}' AS child_table, '{fk.parent}' AS parent_table, "
                f"count(*) AS orphans FROM {t.name} c WHERE NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {cond}) "
                f"GROUP BY c.COUNTRY"
            )
    return "\nUNION ALL\n".join(parts)


def _columns_sql() -> str:
    parts = []
    for t in TABLES:
        for c in t.columns:
            rules = [("not_null", f"{c.name} IS NULL")]
            if c.type == TEXT:
                rules.append(("length", f"length({c.name}) > {c.limit}"))
            elif c.type == INT:
                rules.append(("range", f"({c.name} < -2147483648 OR {c.name} > 2147483647)"))
            for rule, cond in rules:
                parts.append(
                    f"SELECT COUNTRY AS country, '{t.name}' AS table_name, '{c.name}' AS column_name, "
                    f"'{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM {t.name} GROUP BY COUNTRY"
                )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


CHECK_CTES = f"""{BUILT_CTES},
pk_violations AS ({_pk_sql()}),
fk_orphans AS ({_fk_sql()}),
column_violations AS ({_columns_sql()}),
gate AS (
    SELECT country, 'primary_key' AS "check", table_name, violations FROM pk_violations
    UNION ALL
    SELECT country, 'foreign_key', child_table, sum(orphans) FROM fk_orphans GROUP BY ALL
    UNION ALL
    SELECT country, 'column', table_name, sum(violations) FROM column_violations GROUP BY ALL
),
staged_countries AS (
    SELECT COUNTRY FROM stage_population UNION SELECT COUNTRY FROM stage_territory
    UNION SELECT COUNTRY FROM stage_sector UNION SELECT COUNTRY FROM stage_deaths
),
loaded AS (SELECT COUNTRY FROM staged_countries WHERE COUNTRY NOT IN (SELECT country FROM gate))"""

CHECK_PRIMARY_KEYS_SQL = f"WITH {CHECK_CTES} SELECT * FROM pk_violations"
CHECK_FOREIGN_KEYS_SQL = f"WITH {CHECK_CTES} SELECT * FROM fk_orphans"
CHECK_COLUMNS_SQL = f"WITH {CHECK_CTES} SELECT * FROM column_violations"
WAREHOUSE_GATE_SQL = f"WITH {CHECK_CTES} SELECT country, \"check\", table_name, CAST(violations AS BIGINT) AS violations FROM gate"

LOAD_WAREHOUSE_SQL = f"""WITH {CHECK_CTES},
counts AS (
    {' UNION ALL '.join(f"SELECT COUNTRY, '{t.name}' AS table_name, count(*) AS n FROM {t.name} GROUP BY COUNTRY" for t in TABLES)}
),
names AS (SELECT * FROM (VALUES {', '.join(f"('{t.name}')" for t in TABLES)}) v(table_name))
SELECT s.COUNTRY AS country, n.table_name, coalesce(c.n, 0) AS rows, s.COUNTRY IN (SELECT COUNTRY FROM loaded) AS loaded
FROM staged_countries s CROSS JOIN names n
LEFT JOIN counts c ON c.COUNTRY = s.COUNTRY AND c.table_name = n.table_name
"""


def loaded_ctes() -> str:
    """The built tables restricted to loaded countries, as CTEs named ``l_<table>``."""
    parts = [CHECK_CTES]
    for t in TABLES:
        parts.append(f"l_{t.name} AS ({_select_declared(t.name)} WHERE COUNTRY IN (SELECT COUNTRY FROM loaded))")
    return ",\n".join(parts)


LOADED_CTES = loaded_ctes()

TRANSFORM_TO_STAGING_SQL = f"""WITH {STAGING_CTES}
SELECT COUNTRY AS country, 'population' AS dataset, count(*) AS rows FROM stage_population GROUP BY 1
UNION ALL SELECT COUNTRY, 'territory', count(*) FROM stage_territory GROUP BY 1
UNION ALL SELECT COUNTRY, 'sector', count(*) FROM stage_sector GROUP BY 1
UNION ALL SELECT COUNTRY, 'deaths', count(*) FROM stage_deaths GROUP BY 1
"""
