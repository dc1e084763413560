"""The star-schema warehouse: table declarations, dimension and fact builders, and the gate.

One declaration per table (columns with types and text limits, primary key, foreign keys)
drives the DDL, the checks and the load order. Every table carries COUNTRY first: territory
codes are unique only within a country, so every key and every join includes it.

Builders take staged DataFrames and return lazy plans. Integer columns stay 64-bit while the
tables are built and checked, so that the 32-bit range check can see an overflow; they are
cast to INT when written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions import clean_text
from statmart.operators import (
    check_columns,
    check_foreign_key,
    check_primary_key,
    collapse_max,
    first_by,
)

INT, TEXT, DOUBLE = "int", "string", "double"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    limit: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] | None
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl_columns(self) -> str:
        return ", ".join(f"{c.name} {c.type.upper()}" for c in self.columns)


def _c(name: str, type_: str, limit: int | None = None) -> Column:
    return Column(name, type_, limit)


COUNTRY = _c("COUNTRY", TEXT, 200)

# The ten tables in load order: dimensions before the facts that reference them.
TABLES = (
    Table("dim_autonomy", (COUNTRY, _c("CODAUTO", INT), _c("CODAUTO_NAME", TEXT, 200)), ("CODAUTO",)),
    Table(
        "dim_province",
        (COUNTRY, _c("CPRO", INT), _c("CODAUTO", INT), _c("CPRO_NAME", TEXT, 200)),
        ("CPRO",),
        (ForeignKey(("CODAUTO",), "dim_autonomy"),),
    ),
    Table("dim_time", (COUNTRY, _c("YEAR", INT)), ("YEAR",)),
    Table("dim_sex", (COUNTRY, _c("SEX", TEXT, 50)), ("SEX",)),
    Table(
        "dim_death_cause",
        (COUNTRY, _c("DEATH_CAUSE_CODE", TEXT, 200), _c("DEATH_CAUSE_NAME", TEXT, 300)),
        ("DEATH_CAUSE_CODE",),
    ),
    Table("dim_economic_sector", (COUNTRY, _c("ECONOMIC_SECTOR", TEXT, 200)), ("ECONOMIC_SECTOR",)),
    Table(
        "dim_municipality",
        (COUNTRY, _c("CPRO", INT), _c("MUN_NUMBER", INT), _c("MUN_NAME", TEXT, 200)),
        ("CPRO", "MUN_NUMBER"),
        (ForeignKey(("CPRO",), "dim_province"),),
    ),
    Table(
        "fact_deaths",
        (
            COUNTRY,
            _c("CPRO", INT),
            _c("YEAR", INT),
            _c("SEX", TEXT, 50),
            _c("DEATH_CAUSE_CODE", TEXT, 200),
            _c("TOTAL_DEATHS", INT),
        ),
        ("CPRO", "YEAR", "SEX", "DEATH_CAUSE_CODE"),
        (
            ForeignKey(("CPRO",), "dim_province"),
            ForeignKey(("YEAR",), "dim_time"),
            ForeignKey(("SEX",), "dim_sex"),
            ForeignKey(("DEATH_CAUSE_CODE",), "dim_death_cause"),
        ),
    ),
    Table(
        "fact_economic_sector",
        (
            COUNTRY,
            _c("CPRO", INT),
            _c("YEAR", INT),
            _c("ECONOMIC_SECTOR", TEXT, 200),
            _c("TOTAL_VALUE", DOUBLE),
        ),
        ("CPRO", "YEAR", "ECONOMIC_SECTOR"),
        (
            ForeignKey(("CPRO",), "dim_province"),
            ForeignKey(("YEAR",), "dim_time"),
            ForeignKey(("ECONOMIC_SECTOR",), "dim_economic_sector"),
        ),
    ),
    Table(
        "fact_population_municipality",
        (
            COUNTRY,
            _c("CPRO", INT),
            _c("MUN_NUMBER", INT),
            _c("YEAR", INT),
            _c("POPULATION_TOTAL", INT),
            _c("MALE_TOTAL", INT),
            _c("FEMALE_TOTAL", INT),
        ),
        ("CPRO", "MUN_NUMBER", "YEAR"),
        (
            ForeignKey(("CPRO", "MUN_NUMBER"), "dim_municipality"),
            ForeignKey(("YEAR",), "dim_time"),
        ),
    ),
)
TABLE_BY_NAME = {t.name: t for t in TABLES}
TABLE_NAMES = tuple(t.name for t in TABLES)
DIMENSIONS = tuple(n for n in TABLE_NAMES if n.startswith("dim_"))
FACTS = tuple(n for n in TABLE_NAMES if n.startswith("fact_"))


def create_star_schema_sql(database: str, location: str | None = None) -> list[str]:
    """DDL that creates the warehouse database and its ten Parquet tables if absent."""
    loc = f" LOCATION '{location}'" if location else ""
    stmts = [f"CREATE DATABASE IF NOT EXISTS {database}{loc}"]
    for t in TABLES:
        data_cols = ", ".join(f"{c.name} {c.type.upper()}" for c in t.columns if c.name != "COUNTRY")
        stmts.append(
            f"CREATE TABLE IF NOT EXISTS {database}.{t.name} ({data_cols}, COUNTRY STRING) "
            "USING parquet PARTITIONED BY (COUNTRY)" + (f" LOCATION '{location}/{t.name}'" if location else "")
        )
    return stmts


def create_star_schema(spark, database: str, location: str | None = None) -> list[str]:
    """Create the warehouse database and its ten tables in the session catalog if absent.

    Tables are Parquet, partitioned by COUNTRY. Returns the table names. Parquet tables do not
    enforce keys or NOT NULL; the gate (:func:`warehouse_gate`) checks them before a load.
    """
    for stmt in create_star_schema_sql(database, location):
        spark.sql(stmt)
    return [t.name for t in TABLES]


def to_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Select a built table's columns in declared order, cast to the declared types."""
    t = TABLE_BY_NAME[table]
    return df.select(*[F.col(c.name).try_cast(c.type).alias(c.name) for c in t.columns])


# ----------------------------------------------------------------------- load preparation


def _code(c: str):
    """A staged code or year as an integer (codes are digit strings such as '04')."""
    return F.col(c).try_cast("long")


def prepare_territory(territory: DataFrame) -> DataFrame:
    return territory.select(
        "COUNTRY",
        _code("CODAUTO").alias("CODAUTO"),
        clean_text("CODAUTO_NAME").alias("CODAUTO_NAME"),
        _code("CPRO").alias("CPRO"),
        clean_text("CPRO_NAME").alias("CPRO_NAME"),
        "ROW_ID",
    )


def prepare_population(population: DataFrame) -> DataFrame:
    """Population staging prepared for loading; columns beyond the staged ones pass through."""
    extra = [c for c in population.columns if c not in _STAGED_POPULATION]
    return population.select(
        "COUNTRY",
        _code("CPRO").alias("CPRO"),
        clean_text("CPRO_NAME").alias("CPRO_NAME"),
        _code("MUN_NUMBER").alias("MUN_NUMBER"),
        clean_text("MUN_NAME").alias("MUN_NAME"),
        "POBLATION",
        "MALE",
        "FEMALE",
        _code("YEAR").alias("YEAR"),
        "LINE_ID",
        *extra,
    )


_STAGED_POPULATION = {
    "COUNTRY", "CPRO", "CPRO_NAME", "MUN_NUMBER", "MUN_NAME", "POBLATION", "MALE", "FEMALE", "YEAR", "LINE_ID",
}


def prepare_sector(sector: DataFrame) -> DataFrame:
    return sector.select(
        "COUNTRY",
        _code("CPRO").alias("CPRO"),
        clean_text("CPRO_NAME").alias("CPRO_NAME"),
        clean_text("ECONOMIC_SECTOR").alias("ECONOMIC_SECTOR"),
        _code("YEAR").alias("YEAR"),
        F.col("TOTAL").cast("double").alias("TOTAL"),
    )


def prepare_deaths(deaths: DataFrame) -> DataFrame:
    return deaths.select(
        "COUNTRY",
        clean_text("SEX").alias("SEX"),
        _code("YEAR").alias("YEAR"),
        "TOTAL",
        _code("CPRO").alias("CPRO"),
        clean_text("CPRO_NAME").alias("CPRO_NAME"),
        clean_text("DEATH_CAUSE_CODE").alias("DEATH_CAUSE_CODE"),
        clean_text("DEATH_CAUSE_NAME").alias("DEATH_CAUSE_NAME"),
        "ROW_ID",
    )


# ---------------------------------------------------------------------------- dimensions


def dim_autonomy(territory: DataFrame) -> DataFrame:
    """Distinct (COUNTRY, CODAUTO, CODAUTO_NAME) with a code; two spellings give two rows."""
    t = prepare_territory(territory)
    return t.filter(F.col("CODAUTO").isNotNull()).select("COUNTRY", "CODAUTO", "CODAUTO_NAME").distinct()


def dim_province(territory: DataFrame) -> DataFrame:
    """One row per (COUNTRY, CPRO): community and name of its first territory row by ROW_ID."""
    t = prepare_territory(territory).filter(
        F.col("CPRO").isNotNull() & F.col("CODAUTO").isNotNull()
    )
    return first_by(t, ["COUNTRY", "CPRO"], ["CODAUTO", "CPRO_NAME"], "ROW_ID")


def dim_time(population: DataFrame, sector: DataFrame, deaths: DataFrame) -> DataFrame:
    """Distinct non-null (COUNTRY, YEAR) over the three staged datasets."""
    years = (
        population.select("COUNTRY", _code("YEAR").alias("YEAR"))
        .unionByName(sector.select("COUNTRY", _code("YEAR").alias("YEAR")))
        .unionByName(deaths.select("COUNTRY", _code("YEAR").alias("YEAR")))
    )
    return years.filter(F.col("YEAR").isNotNull()).distinct()


def dim_sex(deaths: DataFrame) -> DataFrame:
    """Distinct (COUNTRY, SEX); case matters and both-sexes labels stay members."""
    return deaths.select("COUNTRY", clean_text("SEX").alias("SEX")).distinct()


def dim_death_cause(deaths: DataFrame) -> DataFrame:
    """One name per (COUNTRY, DEATH_CAUSE_CODE): the name of its smallest ROW_ID."""
    d = prepare_deaths(deaths)
    return first_by(d, ["COUNTRY", "DEATH_CAUSE_CODE"], ["DEATH_CAUSE_NAME"], "ROW_ID")


def dim_economic_sector(sector: DataFrame) -> DataFrame:
    """Distinct (COUNTRY, ECONOMIC_SECTOR), trimmed; case matters."""
    return sector.select("COUNTRY", clean_text("ECONOMIC_SECTOR").alias("ECONOMIC_SECTOR")).distinct()


def dim_municipality(population: DataFrame) -> DataFrame:
    """One name per (COUNTRY, CPRO, MUN_NUMBER): the earliest year's spelling (then LINE_ID)."""
    p = prepare_population(population).filter(
        F.col("CPRO").isNotNull() & F.col("MUN_NUMBER").isNotNull()
    )
    return first_by(
        p, ["COUNTRY", "CPRO", "MUN_NUMBER"], ["MUN_NAME"], F.struct("YEAR", "LINE_ID")
    )


# --------------------------------------------------------------------------------- facts


def fact_deaths(deaths: DataFrame) -> DataFrame:
    """Deaths by province, year, sex and cause; complete rows only, not de-duplicated."""
    d = prepare_deaths(deaths)
    return d.filter(
        F.col("CPRO").isNotNull() & F.col("YEAR").isNotNull() & F.col("TOTAL").isNotNull()
    ).select(
        "COUNTRY", "CPRO", "YEAR", "SEX", "DEATH_CAUSE_CODE", F.col("TOTAL").alias("TOTAL_DEATHS")
    )


def fact_economic_sector(sector: DataFrame) -> DataFrame:
    """Yearly mean share per province and sector; complete rows only, not de-duplicated."""
    s = prepare_sector(sector)
    return s.filter(
        F.col("CPRO").isNotNull() & F.col("YEAR").isNotNull() & F.col("TOTAL").isNotNull()
    ).select("COUNTRY", "CPRO", "YEAR", "ECONOMIC_SECTOR", F.col("TOTAL").alias("TOTAL_VALUE"))


POPULATION_FACT_KEYS = ["COUNTRY", "CPRO", "MUN_NUMBER", "YEAR"]
POPULATION_MEASURES = {"POPULATION_TOTAL": "POBLATION", "MALE_TOTAL": "MALE", "FEMALE_TOTAL": "FEMALE"}


def population_fact_rows(population: DataFrame) -> DataFrame:
    """Staged population rows that enter the fact: keys and all three measures present."""
    p = prepare_population(population)
    cond = F.lit(True)
    for c in POPULATION_FACT_KEYS + list(POPULATION_MEASURES.values()):
        cond = cond & F.col(c).isNotNull()
    return p.filter(cond)


def fact_population(population: DataFrame) -> DataFrame:
    """Municipal population per year; repeated keys merged by each measure's own maximum."""
    return collapse_max(population_fact_rows(population), POPULATION_FACT_KEYS, POPULATION_MEASURES)


def build_tables(population: DataFrame, territory: DataFrame, sector: DataFrame, deaths: DataFrame) -> dict[str, DataFrame]:
    """The ten warehouse tables, as lazy plans over the staged tables."""
    return {
        "dim_autonomy": dim_autonomy(territory),
        "dim_province": dim_province(territory),
        "dim_time": dim_time(population, sector, deaths),
        "dim_sex": dim_sex(deaths),
        "dim_death_cause": dim_death_cause(deaths),
        "dim_economic_sector": dim_economic_sector(sector),
        "dim_municipality": dim_municipality(population),
        "fact_deaths": fact_deaths(deaths),
        "fact_economic_sector": fact_economic_sector(sector),
        "fact_population_municipality": fact_population(population),
    }


# ------------------------------------------------------------------------------- checks


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys per (country, table_name); dim_autonomy is keyed on (COUNTRY, CODAUTO)."""
    frames = []
    for t in TABLES:
        if t.primary_key is None:
            continue
        v = check_primary_key(tables[t.name], ["COUNTRY", *t.primary_key], ["COUNTRY"])
        frames.append(
            v.select(F.col("COUNTRY").alias("country"), F.lit(t.name).alias("table_name"), "violations")
        )
    return _union_all(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows per (country, child_table, parent_table), over the eleven relations."""
    frames = []
    for t in TABLES:
        for fk in t.foreign_keys:
            keys = ["COUNTRY", *fk.columns]
            v = check_foreign_key(tables[t.name], tables[fk.parent], keys, ["COUNTRY"])
            frames.append(
                v.select(
                    F.col("COUNTRY").alias("country"),
                    F.lit(t.name).alias("child_table"),
                    F.lit(fk.parent).alias("parent_table"),
                    "orphans",
                )
            )
    return _union_all(frames)


def column_rules(table: str) -> list[tuple[str, str, object]]:
    """Column limits of a declared table: not_null everywhere, length for text, range for INT."""
    rules: list[tuple[str, str, object]] = []
    for c in TABLE_BY_NAME[table].columns:
        rules.append((c.name, "not_null", None))
        if c.type == TEXT:
            rules.append((c.name, "length", c.limit))
        elif c.type == INT:
            rules.append((c.name, "range", None))
    return rules


def check_column_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (country, table_name, column_name, rule)."""
    frames = []
    for t in TABLES:
        v = check_columns(tables[t.name], column_rules(t.name), "COUNTRY")
        frames.append(
            v.select(
                F.col("COUNTRY").alias("country"),
                F.lit(t.name).alias("table_name"),
                "column_name",
                "rule",
                "violations",
            )
        )
    return _union_all(frames)


def broken_rules(table: str):
    """The number of column limits that a row of the table breaks."""
    broken = F.lit(0)
    for col, rule, param in column_rules(table):
        c = F.col(col)
        if rule == "not_null":
            bad = c.isNull()
        elif rule == "length":
            bad = F.length(c) > F.lit(int(param))
        else:
            bad = (c < F.lit(-(2**31))) | (c > F.lit(2**31 - 1))
        broken = broken + F.coalesce(bad, F.lit(False)).cast("long")
    return broken


def _key_and_column_violations(df: DataFrame, table: str) -> DataFrame:
    """Primary-key and column-limit violations of one table per country, in one aggregation.

    Rows are grouped by the full key (partial aggregation combines repeated keys map-side),
    counting rows and rule violations per key; a second, small aggregation sums them per
    country. Returns (country, check, table_name, violations) for counts above zero.
    """
    t = TABLE_BY_NAME[table]
    per_key = df.groupBy("COUNTRY", *t.primary_key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(broken_rules(table)).alias("_bad")
    )
    per_country = per_key.groupBy(F.col("COUNTRY").alias("country")).agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1).otherwise(0)).cast("long").alias("primary_key"),
        F.sum("_bad").cast("long").alias("column"),
    )
    stacked = F.explode(
        F.array(
            F.struct(F.lit("primary_key").alias("check"), F.col("primary_key").alias("violations")),
            F.struct(F.lit("column").alias("check"), F.col("column").alias("violations")),
        )
    )
    return (
        per_country.select("country", stacked.alias("_r"))
        .select("country", "_r.check", F.lit(table).alias("table_name"), "_r.violations")
        .filter(F.col("violations") > 0)
    )


def warehouse_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (country, check, table_name); a country without a row may be loaded.

    The counts equal those of :func:`check_primary_keys`, :func:`check_foreign_keys` (summed
    per child table) and :func:`check_column_limits` (summed per table); key and column
    checks share one pass over each table.
    """
    own = _union_all([_key_and_column_violations(tables[t.name], t.name) for t in TABLES])
    fk = (
        check_foreign_keys(tables)
        .groupBy("country", F.col("child_table").alias("table_name"))
        .agg(F.sum("orphans").alias("violations"))
        .select("country", F.lit("foreign_key").alias("check"), "table_name", "violations")
    )
    return own.unionByName(fk).withColumn("violations", F.col("violations").cast("long"))
