"""Reports over the warehouse.

Every function takes warehouse tables as DataFrames (normally restricted to the countries the
latest load loaded) and returns a lazy plan. Joins are equi-joins on COUNTRY plus the
dimension key; dimensions are small per country, so adaptive execution broadcasts them when
their measured size allows and falls back to a shuffle join otherwise.

Shares are averaged, never summed; population is a yearly snapshot and is never added
across years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Labels of rows that add up other rows in the deaths extract.
BOTH_SEXES_LABEL = "Total"
ALL_CAUSES_CODE = "000"


def _with_autonomy(fact: DataFrame, dim_province: DataFrame, dim_autonomy: DataFrame) -> DataFrame:
    """Attach CODAUTO and CODAUTO_NAME through the province; unmatched rows drop out."""
    return fact.join(dim_province.select("COUNTRY", "CPRO", "CODAUTO"), ["COUNTRY", "CPRO"]).join(
        dim_autonomy.select("COUNTRY", "CODAUTO", "CODAUTO_NAME"), ["COUNTRY", "CODAUTO"]
    )


def deaths_by_autonomy(fact_deaths: DataFrame, dim_province: DataFrame, dim_autonomy: DataFrame) -> DataFrame:
    """Deaths by community, cause code and sex."""
    return (
        _with_autonomy(fact_deaths, dim_province, dim_autonomy)
        .groupBy("COUNTRY", "CODAUTO", "CODAUTO_NAME", "DEATH_CAUSE_CODE", "SEX")
        .agg(F.sum("TOTAL_DEATHS").cast("long").alias("TOTAL_DEATHS"))
    )


def sector_share_by_autonomy(
    fact_economic_sector: DataFrame, dim_province: DataFrame, dim_autonomy: DataFrame
) -> DataFrame:
    """Unweighted mean of provincial employment shares by community, sector and year."""
    return (
        _with_autonomy(fact_economic_sector, dim_province, dim_autonomy)
        .groupBy("COUNTRY", "CODAUTO", "CODAUTO_NAME", "ECONOMIC_SECTOR", "YEAR")
        .agg(F.avg("TOTAL_VALUE").alias("TOTAL_VALUE"))
    )


def population_by_sex(fact_population: DataFrame) -> DataFrame:
    """National male, female and total population per country and year."""
    return fact_population.groupBy("COUNTRY", "YEAR").agg(
        F.sum("MALE_TOTAL").cast("long").alias("MALE_TOTAL"),
        F.sum("FEMALE_TOTAL").cast("long").alias("FEMALE_TOTAL"),
        F.sum("POPULATION_TOTAL").cast("long").alias("POPULATION_TOTAL"),
    )


def territory_rollup(fact_population: DataFrame, dim_province: DataFrame) -> DataFrame:
    """Population at municipality, province, community and country level for every year.

    Each level aggregates the one below it: the municipality rows are the fact rows joined to
    their province, the province totals are one aggregation of those, and the community and
    country totals aggregate the (much smaller) province totals. No row is expanded per level.
    """
    muni = fact_population.join(dim_province.select("COUNTRY", "CPRO", "CODAUTO"), ["COUNTRY", "CPRO"]).select(
        "COUNTRY", "YEAR", "CODAUTO", "CPRO", "MUN_NUMBER", F.col("POPULATION_TOTAL").cast("long").alias("POPULATION_TOTAL")
    )
    province = muni.groupBy("COUNTRY", "YEAR", "CODAUTO", "CPRO").agg(
        F.sum("POPULATION_TOTAL").alias("POPULATION_TOTAL")
    )
    community = province.groupBy("COUNTRY", "YEAR", "CODAUTO").agg(F.sum("POPULATION_TOTAL").alias("POPULATION_TOTAL"))
    country = community.groupBy("COUNTRY", "YEAR").agg(F.sum("POPULATION_TOTAL").alias("POPULATION_TOTAL"))
    none_int = F.lit(None).cast("int")
    cols = ["COUNTRY", "YEAR", "level", "CODAUTO", "CPRO", "MUN_NUMBER", "POPULATION_TOTAL"]
    return (
        muni.withColumn("level", F.lit("municipality")).select(*cols)
        .unionByName(province.select("COUNTRY", "YEAR", F.lit("province").alias("level"), "CODAUTO", "CPRO",
                                     none_int.alias("MUN_NUMBER"), "POPULATION_TOTAL"))
        .unionByName(community.select("COUNTRY", "YEAR", F.lit("community").alias("level"), "CODAUTO",
                                      none_int.alias("CPRO"), none_int.alias("MUN_NUMBER"), "POPULATION_TOTAL"))
        .unionByName(country.select("COUNTRY", "YEAR", F.lit("country").alias("level"), none_int.alias("CODAUTO"),
                                    none_int.alias("CPRO"), none_int.alias("MUN_NUMBER"), "POPULATION_TOTAL"))
    )


def _previous_year(df: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Add values of the same key's row of YEAR - 1 (``{new: source}`` columns, null if there is none).

    Keys must hold one row per year, so a window is never longer than the series.
    """
    series = Window.partitionBy(*keys).orderBy("YEAR")
    follows = F.lag("YEAR").over(series) == F.col("YEAR") - 1
    return df.select("*", *[F.when(follows, F.lag(src).over(series)).alias(new) for new, src in cols.items()])


def population_year_over_year(fact_population: DataFrame) -> DataFrame:
    """Each municipality's change from the year before (null when that year has no row)."""
    keys = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    f = fact_population.select(*keys, "YEAR", "POPULATION_TOTAL")
    j = _previous_year(f, keys, {"prev_total": "POPULATION_TOTAL"})
    change = F.col("POPULATION_TOTAL").cast("long") - F.col("prev_total").cast("long")
    return j.select(
        *keys,
        "YEAR",
        "POPULATION_TOTAL",
        "prev_total",
        change.alias("change"),
        F.when(F.col("prev_total") != 0, change / F.col("prev_total")).alias("pct_change"),
    )


def deaths_year_over_year(fact_deaths: DataFrame) -> DataFrame:
    """Deaths per province, sex and cause, with the change from the year before."""
    keys = ["COUNTRY", "CPRO", "SEX", "DEATH_CAUSE_CODE"]
    per_year = fact_deaths.groupBy(*keys, "YEAR").agg(F.sum("TOTAL_DEATHS").cast("long").alias("deaths"))
    j = _previous_year(per_year, keys, {"prev_deaths": "deaths"})
    return j.select(*keys, "YEAR", "deaths", "prev_deaths", (F.col("deaths") - F.col("prev_deaths")).alias("change"))


def aggregate_country_year(fact_population: DataFrame) -> DataFrame:
    """Pre-aggregated country-year population table."""
    return fact_population.groupBy("COUNTRY", "YEAR").agg(
        F.sum("POPULATION_TOTAL").cast("long").alias("POPULATION_TOTAL"),
        F.sum("MALE_TOTAL").cast("long").alias("MALE_TOTAL"),
        F.sum("FEMALE_TOTAL").cast("long").alias("FEMALE_TOTAL"),
        F.count(F.lit(1)).alias("municipalities"),
        F.count_distinct("CPRO").alias("provinces"),
    )


def municipality_key(dim_municipality: DataFrame) -> DataFrame:
    """A municipality id unique within its country: CPRO * 1000 + MUN_NUMBER."""
    return dim_municipality.select(
        "COUNTRY",
        "CPRO",
        "MUN_NUMBER",
        (F.col("CPRO").cast("long") * 1000 + F.col("MUN_NUMBER")).alias("MUN_ID"),
        F.col("MUN_NUMBER").between(0, 999).alias("valid"),
    )


def sector_estimate(fact_population: DataFrame, fact_economic_sector: DataFrame) -> DataFrame:
    """People per municipality and sector: population times the provincial share / 100."""
    j = fact_population.join(
        fact_economic_sector.select("COUNTRY", "CPRO", "YEAR", "ECONOMIC_SECTOR", "TOTAL_VALUE"),
        ["COUNTRY", "CPRO", "YEAR"],
    )
    return j.select(
        "COUNTRY",
        "CPRO",
        "MUN_NUMBER",
        "YEAR",
        "ECONOMIC_SECTOR",
        (F.col("POPULATION_TOTAL") * F.col("TOTAL_VALUE") / 100).alias("people"),
    )


def star_join_population(
    fact_population: DataFrame, dim_municipality: DataFrame, dim_province: DataFrame, dim_autonomy: DataFrame
) -> DataFrame:
    """Every population fact row labelled with municipality, province and community names."""
    j = (
        fact_population.join(dim_municipality, ["COUNTRY", "CPRO", "MUN_NUMBER"])
        .join(dim_province, ["COUNTRY", "CPRO"])
        .join(dim_autonomy, ["COUNTRY", "CODAUTO"])
    )
    return j.select(
        "COUNTRY",
        "CODAUTO",
        "CODAUTO_NAME",
        "CPRO",
        "CPRO_NAME",
        "MUN_NUMBER",
        "MUN_NAME",
        "YEAR",
        "POPULATION_TOTAL",
        "MALE_TOTAL",
        "FEMALE_TOTAL",
    )


def population_outliers(fact_population: DataFrame, factor: float = 1.5) -> DataFrame:
    """Municipality-years whose population moved by more than ``factor`` against the year before."""
    keys = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    j = _previous_year(fact_population.select(*keys, "YEAR", "POPULATION_TOTAL"), keys, {"prev_total": "POPULATION_TOTAL"})
    ratio = F.col("POPULATION_TOTAL") / F.col("prev_total")
    return (
        j.filter(F.col("prev_total") > 0)
        .withColumn("ratio", ratio)
        .filter((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))
        .select(*keys, "YEAR", "POPULATION_TOTAL", "prev_total", "ratio")
    )


def population_trend(fact_population: DataFrame, min_years: int = 5, project_year: int = 2025) -> DataFrame:
    """Least-squares population trend per municipality and its projection for ``project_year``.

    Years are centred on 2000 to keep the sums well conditioned. ``r2`` is null for a constant series.
    The few rows of a municipality are brought together before they are summed: they are smaller than the sums.
    """
    x, y = (F.col("YEAR") - 2000).cast("double"), F.col("POPULATION_TOTAL").cast("double")
    keys = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    fitted = fact_population.repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("_at_2000"),
        F.when(F.max(y) != F.min(y), F.regr_r2(y, x)).alias("r2"),
    )
    return fitted.filter(F.col("years") >= min_years).select(
        *keys,
        "years",
        "slope",
        (F.col("_at_2000") - F.col("slope") * 2000).alias("intercept"),
        (F.col("_at_2000") + F.col("slope") * (project_year - 2000)).alias("projection_2025"),
        "r2",
    )


def province_demography_panel(
    fact_population: DataFrame,
    fact_deaths: DataFrame,
    both_sexes: str = BOTH_SEXES_LABEL,
    all_causes: str = ALL_CAUSES_CODE,
) -> DataFrame:
    """Per province and year: population, municipalities, deaths and deaths per 1,000."""
    keys = ["COUNTRY", "CPRO", "YEAR"]
    pop = fact_population.groupBy(*keys).agg(
        F.sum("POPULATION_TOTAL").cast("long").alias("population"),
        F.count(F.lit(1)).alias("municipalities"),
    )
    deaths = (
        fact_deaths.filter((F.col("SEX") != both_sexes) & (F.col("DEATH_CAUSE_CODE") != all_causes))
        .groupBy(*keys)
        .agg(F.sum("TOTAL_DEATHS").cast("long").alias("deaths"))
    )
    j = pop.join(deaths, keys, "full_outer")
    return j.select(
        *keys,
        "population",
        "municipalities",
        "deaths",
        F.when(F.col("population") != 0, F.col("deaths") * 1000 / F.col("population")).alias("death_rate_per_1000"),
    )


def mortality_rate_by_autonomy(fact_deaths: DataFrame, fact_population: DataFrame, dim_province: DataFrame) -> DataFrame:
    """Deaths per 100,000 inhabitants by community, year, sex and cause."""
    prov = dim_province.select("COUNTRY", "CPRO", "CODAUTO")
    deaths = (
        fact_deaths.join(prov, ["COUNTRY", "CPRO"])
        .groupBy("COUNTRY", "CODAUTO", "YEAR", "SEX", "DEATH_CAUSE_CODE")
        .agg(F.sum("TOTAL_DEATHS").cast("long").alias("deaths"))
    )
    pop = (
        fact_population.join(prov, ["COUNTRY", "CPRO"])
        .groupBy("COUNTRY", "CODAUTO", "YEAR")
        .agg(F.sum("POPULATION_TOTAL").cast("long").alias("population"))
    )
    return (
        deaths.join(pop, ["COUNTRY", "CODAUTO", "YEAR"])
        .filter(F.col("population") > 0)
        .select(
            "COUNTRY",
            "CODAUTO",
            "YEAR",
            "SEX",
            "DEATH_CAUSE_CODE",
            "deaths",
            "population",
            (F.col("deaths") * 100000 / F.col("population")).alias("rate_per_100k"),
        )
    )


def sector_workforce_by_autonomy(
    fact_population: DataFrame, fact_economic_sector: DataFrame, dim_province: DataFrame
) -> DataFrame:
    """Estimated people per economic sector by community and year."""
    keys = ["COUNTRY", "CPRO", "YEAR"]
    pop = fact_population.groupBy(*keys).agg(F.sum("POPULATION_TOTAL").cast("long").alias("population"))
    j = pop.join(fact_economic_sector, keys).join(dim_province.select("COUNTRY", "CPRO", "CODAUTO"), ["COUNTRY", "CPRO"])
    return j.groupBy("COUNTRY", "CODAUTO", "YEAR", "ECONOMIC_SECTOR").agg(
        F.sum(F.col("population") * F.col("TOTAL_VALUE") / 100).alias("people")
    )


def municipality_growth_ranking(
    fact_population: DataFrame, from_year: int = 2008, to_year: int = 2024, top: int = 10
) -> DataFrame:
    """Per province, the ``top`` municipalities that grew fastest from ``from_year`` to ``to_year``."""
    keys = ["COUNTRY", "CPRO", "MUN_NUMBER"]
    a = fact_population.filter(F.col("YEAR") == from_year).select(*keys, F.col("POPULATION_TOTAL").alias("from_total"))
    b = fact_population.filter(F.col("YEAR") == to_year).select(*keys, F.col("POPULATION_TOTAL").alias("to_total"))
    j = a.join(b, keys).filter(F.col("from_total") > 0).withColumn(
        "growth", F.col("to_total") / F.col("from_total")
    )
    w = Window.partitionBy("COUNTRY", "CPRO").orderBy(F.col("growth").desc(), F.col("MUN_NUMBER").asc())
    return (
        j.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("COUNTRY", "CPRO", F.col("rank").cast("int").alias("rank"), "MUN_NUMBER", "from_total", "to_total", "growth")
    )


def population_concentration(fact_population: DataFrame) -> DataFrame:
    """Share of each province's population held by its largest municipality, per year."""
    keys = ["COUNTRY", "CPRO", "YEAR"]
    top = F.max_by("MUN_NUMBER", F.struct(F.col("POPULATION_TOTAL"), -F.col("MUN_NUMBER")))
    agg = fact_population.groupBy(*keys).agg(
        F.sum("POPULATION_TOTAL").cast("long").alias("province_total"),
        F.count(F.lit(1)).alias("municipalities"),
        top.alias("top_mun_number"),
        F.max("POPULATION_TOTAL").alias("_top_total"),
    )
    return agg.filter(F.col("province_total") > 0).select(
        *keys,
        "province_total",
        "municipalities",
        "top_mun_number",
        (F.col("_top_total") / F.col("province_total")).alias("top_share"),
    )


def cause_share_by_province(fact_deaths: DataFrame, all_causes: str = ALL_CAUSES_CODE) -> DataFrame:
    """Share of each cause in a province's deaths per year and sex, the all-causes rows left out."""
    keys = ["COUNTRY", "CPRO", "YEAR", "SEX"]
    per_cause = (
        fact_deaths.filter(F.col("DEATH_CAUSE_CODE") != all_causes)
        .groupBy(*keys, "DEATH_CAUSE_CODE")
        .agg(F.sum("TOTAL_DEATHS").cast("long").alias("deaths"))
    )
    # A group holds one row per cause, so a window is small and spares a second pass over the fact and a join.
    totals = F.sum("deaths").over(Window.partitionBy(*keys))
    return per_cause.withColumn("_total", totals).select(
        *keys,
        "DEATH_CAUSE_CODE",
        "deaths",
        F.when(F.col("_total") != 0, F.col("deaths") / F.col("_total")).alias("share"),
    )


def sex_balance_by_municipality(fact_population: DataFrame, low: float = 0.4, high: float = 0.6) -> DataFrame:
    """Share of women per municipality and year; ``unbalanced`` outside [low, high]."""
    both = F.col("MALE_TOTAL").cast("long") + F.col("FEMALE_TOTAL")
    share = F.col("FEMALE_TOTAL") / both
    return fact_population.filter(both > 0).select(
        "COUNTRY",
        "CPRO",
        "MUN_NUMBER",
        "YEAR",
        share.alias("female_share"),
        ((share < low) | (share > high)).alias("unbalanced"),
    )


def check_total_equals_parts(fact_population: DataFrame) -> DataFrame:
    """Municipality-years whose total differs from male plus female; reported, never blocking."""
    gap = F.col("POPULATION_TOTAL").cast("long") - F.col("MALE_TOTAL") - F.col("FEMALE_TOTAL")
    return fact_population.filter(gap != 0).select(
        "COUNTRY", "CPRO", "MUN_NUMBER", "YEAR", "POPULATION_TOTAL", "MALE_TOTAL", "FEMALE_TOTAL", gap.alias("gap")
    )


def approx_measure_quantiles(fact_population: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of municipal population per country and year."""
    pct = F.percentile_approx("POPULATION_TOTAL", [0.5, 0.99], accuracy)
    return fact_population.groupBy("COUNTRY", "YEAR").agg(pct.alias("_p")).select(
        "COUNTRY", "YEAR", F.col("_p")[0].cast("double").alias("p50"), F.col("_p")[1].cast("double").alias("p99")
    )
