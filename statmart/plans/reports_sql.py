"""Independent DuckDB SQL stating the results of the reports over the loaded warehouse, used to test the Spark plans.

``l_<table>`` are the built tables restricted to the countries whose gate passed.
"""

from statmart.plans.warehouse_sql import LOADED_CTES


def _over_loaded(body: str) -> str:
    return f"WITH {LOADED_CTES}\n{body}"


DEATHS_BY_AUTONOMY_SQL = _over_loaded("""
SELECT f.COUNTRY, a.CODAUTO, a.CODAUTO_NAME, f.DEATH_CAUSE_CODE, f.SEX, CAST(sum(f.TOTAL_DEATHS) AS BIGINT) AS TOTAL_DEATHS
FROM l_fact_deaths f
JOIN l_dim_province p ON p.COUNTRY = f.COUNTRY AND p.CPRO = f.CPRO
JOIN l_dim_autonomy a ON a.COUNTRY = p.COUNTRY AND a.CODAUTO = p.CODAUTO
GROUP BY ALL
""")

SECTOR_SHARE_BY_AUTONOMY_SQL = _over_loaded("""
SELECT f.COUNTRY, a.CODAUTO, a.CODAUTO_NAME, f.ECONOMIC_SECTOR, f.YEAR, avg(f.TOTAL_VALUE) AS TOTAL_VALUE
FROM l_fact_economic_sector f
JOIN l_dim_province p ON p.COUNTRY = f.COUNTRY AND p.CPRO = f.CPRO
JOIN l_dim_autonomy a ON a.COUNTRY = p.COUNTRY AND a.CODAUTO = p.CODAUTO
GROUP BY ALL
""")

POPULATION_BY_SEX_SQL = _over_loaded("""
SELECT COUNTRY, YEAR, CAST(sum(MALE_TOTAL) AS BIGINT) AS MALE_TOTAL, CAST(sum(FEMALE_TOTAL) AS BIGINT) AS FEMALE_TOTAL,
       CAST(sum(POPULATION_TOTAL) AS BIGINT) AS POPULATION_TOTAL
FROM l_fact_population_municipality GROUP BY ALL
""")

TERRITORY_ROLLUP_SQL = _over_loaded("""
, j AS (
    SELECT f.COUNTRY, f.YEAR, p.CODAUTO, f.CPRO, f.MUN_NUMBER, f.POPULATION_TOTAL
    FROM l_fact_population_municipality f JOIN l_dim_province p ON p.COUNTRY = f.COUNTRY AND p.CPRO = f.CPRO
)
SELECT COUNTRY, YEAR, 'municipality' AS level, CODAUTO, CPRO, MUN_NUMBER, CAST(sum(POPULATION_TOTAL) AS BIGINT) AS POPULATION_TOTAL FROM j GROUP BY ALL
UNION ALL SELECT COUNTRY, YEAR, 'province', CODAUTO, CPRO, NULL, CAST(sum(POPULATION_TOTAL) AS BIGINT) FROM j GROUP BY COUNTRY, YEAR, CODAUTO, CPRO
UNION ALL SELECT COUNTRY, YEAR, 'community', CODAUTO, NULL, NULL, CAST(sum(POPULATION_TOTAL) AS BIGINT) FROM j GROUP BY COUNTRY, YEAR, CODAUTO
UNION ALL SELECT COUNTRY, YEAR, 'country', NULL, NULL, NULL, CAST(sum(POPULATION_TOTAL) AS BIGINT) FROM j GROUP BY COUNTRY, YEAR
""").replace("\n, j AS", ", j AS")

POPULATION_YEAR_OVER_YEAR_SQL = _over_loaded("""
SELECT c.COUNTRY, c.CPRO, c.MUN_NUMBER, c.YEAR, c.POPULATION_TOTAL, p.POPULATION_TOTAL AS prev_total,
       CAST(c.POPULATION_TOTAL AS BIGINT) - p.POPULATION_TOTAL AS change,
       CASE WHEN p.POPULATION_TOTAL <> 0 THEN (CAST(c.POPULATION_TOTAL AS BIGINT) - p.POPULATION_TOTAL) / p.POPULATION_TOTAL END AS pct_change
FROM l_fact_population_municipality c
LEFT JOIN l_fact_population_municipality p
  ON p.COUNTRY = c.COUNTRY AND p.CPRO = c.CPRO AND p.MUN_NUMBER = c.MUN_NUMBER AND p.YEAR = c.YEAR - 1
""")

DEATHS_YEAR_OVER_YEAR_SQL = _over_loaded("""
, d AS (
    SELECT COUNTRY, CPRO, SEX, DEATH_CAUSE_CODE, YEAR, CAST(sum(TOTAL_DEATHS) AS BIGINT) AS deaths
    FROM l_fact_deaths GROUP BY ALL
)
SELECT c.COUNTRY, c.CPRO, c.SEX, c.DEATH_CAUSE_CODE, c.YEAR, c.deaths, p.deaths AS prev_deaths, c.deaths - p.deaths AS change
FROM d c LEFT JOIN d p ON p.COUNTRY = c.COUNTRY AND p.CPRO = c.CPRO AND p.SEX = c.SEX
  AND p.DEATH_CAUSE_CODE = c.DEATH_CAUSE_CODE AND p.YEAR = c.YEAR - 1
""").replace("\n, d AS", ", d AS")

AGGREGATE_COUNTRY_YEAR_SQL = _over_loaded("""
SELECT COUNTRY, YEAR, CAST(sum(POPULATION_TOTAL) AS BIGINT) AS POPULATION_TOTAL, CAST(sum(MALE_TOTAL) AS BIGINT) AS MALE_TOTAL,
       CAST(sum(FEMALE_TOTAL) AS BIGINT) AS FEMALE_TOTAL, count(*) AS municipalities, count(DISTINCT CPRO) AS provinces
FROM l_fact_population_municipality GROUP BY ALL
""")

SECTOR_ESTIMATE_SQL = _over_loaded("""
SELECT f.COUNTRY, f.CPRO, f.MUN_NUMBER, f.YEAR, s.ECONOMIC_SECTOR, f.POPULATION_TOTAL * s.TOTAL_VALUE / 100 AS people
FROM l_fact_population_municipality f
JOIN l_fact_economic_sector s ON s.COUNTRY = f.COUNTRY AND s.CPRO = f.CPRO AND s.YEAR = f.YEAR
""")

STAR_JOIN_POPULATION_SQL = _over_loaded("""
SELECT f.COUNTRY, a.CODAUTO, a.CODAUTO_NAME, f.CPRO, p.CPRO_NAME, f.MUN_NUMBER, m.MUN_NAME, f.YEAR,
       f.POPULATION_TOTAL, f.MALE_TOTAL, f.FEMALE_TOTAL
FROM l_fact_population_municipality f
JOIN l_dim_municipality m ON m.COUNTRY = f.COUNTRY AND m.CPRO = f.CPRO AND m.MUN_NUMBER = f.MUN_NUMBER
JOIN l_dim_province p ON p.COUNTRY = f.COUNTRY AND p.CPRO = f.CPRO
JOIN l_dim_autonomy a ON a.COUNTRY = p.COUNTRY AND a.CODAUTO = p.CODAUTO
""")

PROVINCE_DEMOGRAPHY_PANEL_SQL = _over_loaded("""
, pop AS (
    SELECT COUNTRY, CPRO, YEAR, CAST(sum(POPULATION_TOTAL) AS BIGINT) AS population, count(*) AS municipalities
    FROM l_fact_population_municipality GROUP BY ALL
), dea AS (
    SELECT COUNTRY, CPRO, YEAR, CAST(sum(TOTAL_DEATHS) AS BIGINT) AS deaths
    FROM l_fact_deaths WHERE SEX <> 'Total' AND DEATH_CAUSE_CODE <> '000' GROUP BY ALL
)
SELECT coalesce(p.COUNTRY, d.COUNTRY) AS COUNTRY, coalesce(p.CPRO, d.CPRO) AS CPRO, coalesce(p.YEAR, d.YEAR) AS YEAR,
       p.population, p.municipalities, d.deaths,
       CASE WHEN p.population <> 0 THEN d.deaths * 1000.0 / p.population END AS death_rate_per_1000
FROM pop p FULL OUTER JOIN dea d ON d.COUNTRY = p.COUNTRY AND d.CPRO = p.CPRO AND d.YEAR = p.YEAR
""").replace("\n, pop AS", ", pop AS")

MORTALITY_RATE_BY_AUTONOMY_SQL = _over_loaded("""
, dea AS (
    SELECT f.COUNTRY, p.CODAUTO, f.YEAR, f.SEX, f.DEATH_CAUSE_CODE, CAST(sum(f.TOTAL_DEATHS) AS BIGINT) AS deaths
    FROM l_fact_deaths f JOIN l_dim_province p ON p.COUNTRY = f.COUNTRY AND p.CPRO = f.CPRO GROUP BY ALL
), pop AS (
    SELECT f.COUNTRY, p.CODAUTO, f.YEAR, CAST(sum(f.POPULATION_TOTAL) AS BIGINT) AS population
    FROM l_fact_population_municipality f JOIN l_dim_province p ON p.COUNTRY = f.COUNTRY AND p.CPRO = f.CPRO GROUP BY ALL
)
SELECT d.*, p.population, d.deaths * 100000.0 / p.population AS rate_per_100k
FROM dea d JOIN pop p USING (COUNTRY, CODAUTO, YEAR) WHERE p.population > 0
""").replace("\n, dea AS", ", dea AS")

SECTOR_WORKFORCE_BY_AUTONOMY_SQL = _over_loaded("""
, pop AS (
    SELECT COUNTRY, CPRO, YEAR, CAST(sum(POPULATION_TOTAL) AS BIGINT) AS population
    FROM l_fact_population_municipality GROUP BY ALL
)
SELECT s.COUNTRY, d.CODAUTO, s.YEAR, s.ECONOMIC_SECTOR, sum(p.population * s.TOTAL_VALUE / 100) AS people
FROM pop p JOIN l_fact_economic_sector s ON s.COUNTRY = p.COUNTRY AND s.CPRO = p.CPRO AND s.YEAR = p.YEAR
JOIN l_dim_province d ON d.COUNTRY = s.COUNTRY AND d.CPRO = s.CPRO
GROUP BY ALL
""").replace("\n, pop AS", ", pop AS")

MUNICIPALITY_GROWTH_RANKING_SQL = _over_loaded("""
, g AS (
    SELECT a.COUNTRY, a.CPRO, a.MUN_NUMBER, a.POPULATION_TOTAL AS from_total, b.POPULATION_TOTAL AS to_total,
           b.POPULATION_TOTAL / a.POPULATION_TOTAL AS growth
    FROM l_fact_population_municipality a JOIN l_fact_population_municipality b
      ON b.COUNTRY = a.COUNTRY AND b.CPRO = a.CPRO AND b.MUN_NUMBER = a.MUN_NUMBER AND a.YEAR = 2008 AND b.YEAR = 2024
    WHERE a.POPULATION_TOTAL > 0
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY COUNTRY, CPRO ORDER BY growth DESC, MUN_NUMBER) AS INTEGER) AS rank FROM g
)
SELECT COUNTRY, CPRO, rank, MUN_NUMBER, from_total, to_total, growth FROM r WHERE rank <= 10
""").replace("\n, g AS", ", g AS")

POPULATION_CONCENTRATION_SQL = _over_loaded("""
, r AS (
    SELECT *, row_number() OVER (PARTITION BY COUNTRY, CPRO, YEAR ORDER BY POPULATION_TOTAL DESC, MUN_NUMBER) AS rn,
           sum(POPULATION_TOTAL) OVER (PARTITION BY COUNTRY, CPRO, YEAR) AS province_total,
           count(*) OVER (PARTITION BY COUNTRY, CPRO, YEAR) AS municipalities
    FROM l_fact_population_municipality
)
SELECT COUNTRY, CPRO, YEAR, CAST(province_total AS BIGINT) AS province_total, municipalities,
       MUN_NUMBER AS top_mun_number, POPULATION_TOTAL / province_total AS top_share
FROM r WHERE rn = 1 AND province_total > 0
""").replace("\n, r AS", ", r AS")

CAUSE_SHARE_BY_PROVINCE_SQL = _over_loaded("""
, d AS (
    SELECT COUNTRY, CPRO, YEAR, SEX, DEATH_CAUSE_CODE, CAST(sum(TOTAL_DEATHS) AS BIGINT) AS deaths
    FROM l_fact_deaths WHERE DEATH_CAUSE_CODE <> '000' GROUP BY ALL
)
SELECT *, CASE WHEN sum(deaths) OVER w <> 0 THEN deaths / sum(deaths) OVER w END AS share
FROM d WINDOW w AS (PARTITION BY COUNTRY, CPRO, YEAR, SEX)
""").replace("\n, d AS", ", d AS")

SEX_BALANCE_BY_MUNICIPALITY_SQL = _over_loaded("""
SELECT COUNTRY, CPRO, MUN_NUMBER, YEAR, FEMALE_TOTAL / (MALE_TOTAL + FEMALE_TOTAL) AS female_share,
       (FEMALE_TOTAL / (MALE_TOTAL + FEMALE_TOTAL) < 0.4 OR FEMALE_TOTAL / (MALE_TOTAL + FEMALE_TOTAL) > 0.6) AS unbalanced
FROM l_fact_population_municipality WHERE CAST(MALE_TOTAL AS BIGINT) + FEMALE_TOTAL > 0
""")
