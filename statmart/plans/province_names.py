"""Find the province that a label names, by likeness of names, whatever code the label carries.

Names are compared within a country only, and only those that share a rare pair of characters:
names that differ by at most one edit per five characters must have one in common (see
:func:`similar_names`), so no likely match is missed and most pairs are never formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions import nfd, province_code_from_label, province_name_from_label
from statmart.plans import staging as st

#: Alike names have at most one edit per this many characters of the longer one: a score of 0.8.
CHARACTERS_PER_EDIT = 5


def comparable_name(name: Column) -> Column:
    """The name's words in lower case, without accents, sorted and joined by a space; '' without words."""
    plain = F.regexp_replace(nfd(F.lower(name)), r"\p{M}+", "")
    return F.array_join(F.array_sort(F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{Nd}]+)"))), " ")


def _rare_pairs(names: DataFrame) -> DataFrame:
    """The rarest character pairs of each (side, COUNTRY, name): enough that alike names share one.

    A name of n characters has n + 1 pairs, with a mark at both ends, and an edit changes two of
    them at most. Alike names whose longer one has m characters share m + 1 - 2m/5 pairs or more,
    so they meet within the first 2n/5 + 1 of each in any common order. Repeated pairs are numbered.
    """
    padded = F.concat(F.lit("\n"), "name", F.lit("\n"))
    pairs = names.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: F.substring(padded, i, F.lit(2)))).alias("pair"))
    pairs = pairs.groupBy("side", "COUNTRY", "name", "pair").agg(F.count("*").alias("n"))
    pairs = pairs.select("side", "COUNTRY", "name", "pair", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("nth"))
    met = pairs.groupBy("COUNTRY", "pair", "nth").agg(F.count("*").alias("names"))
    rarest = Window.partitionBy("side", "COUNTRY", "name").orderBy("names", "pair", "nth")
    ranked = pairs.join(met, ["COUNTRY", "pair", "nth"]).withColumn("rank", F.row_number().over(rarest))
    return ranked.where(F.col("rank") <= F.floor(2 * F.length("name") / CHARACTERS_PER_EDIT) + 1)


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(COUNTRY, left_name, right_name, score): all alike pairs between two tables of (COUNTRY, name).

    The score is 1 less the edits per character of the longer name, 0.8 at least. Null and empty
    names are like none.
    """
    side = lambda df, k: df.where("name != ''").select(F.lit(k).alias("side"), "COUNTRY", "name").distinct()
    pairs = _rare_pairs(side(left, 0).unionByName(side(right, 1)))
    of = lambda k, name: pairs.where(F.col("side") == k).select("COUNTRY", "pair", "nth", F.col("name").alias(name))
    met = of(0, "left_name").join(of(1, "right_name"), ["COUNTRY", "pair", "nth"]).select("COUNTRY", "left_name", "right_name").distinct()
    longer = F.greatest(F.length("left_name"), F.length("right_name"))
    edits = met.withColumn("edits", F.levenshtein("left_name", "right_name")).where(F.col("edits") * CHARACTERS_PER_EDIT <= longer)
    return edits.select("COUNTRY", "left_name", "right_name", (1 - F.col("edits") / longer).alias("score"))


def match_province_names(fetch_log: DataFrame, sector_rows: DataFrame, death_rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each label of the current sector and deaths files with the province whose name is most like its own.

    `provinces` is the province dimension. Labels are trimmed; national and foreign rows are left
    out as in staging. A label without the usual code and separator is a name as a whole. Of
    equally good provinces the one with the smallest code wins; without a good one, CPRO,
    CPRO_NAME and score are null. `label_cpro` is the label's own code, to compare with CPRO.
    """
    kept = [
        st._exclude_labels(st._current_rows(rows, fetch_log, dataset), excluded).select(F.col("country").alias("COUNTRY"), "label")
        for rows, dataset, excluded in ((sector_rows, "sector", st.SECTOR_EXCLUDED_LABELS), (death_rows, "deaths", st.DEATHS_EXCLUDED_LABELS))
    ]
    labels = kept[0].unionByName(kept[1]).groupBy("COUNTRY", "label").agg(F.count("*").alias("rows"))
    labels = labels.withColumn("name", comparable_name(F.coalesce(province_name_from_label("label"), "label")))
    named = provinces.select("COUNTRY", "CPRO", "CPRO_NAME", comparable_name(F.col("CPRO_NAME")).alias("name"))
    best = (
        similar_names(labels, named)
        .join(named.withColumnRenamed("name", "right_name"), ["COUNTRY", "right_name"])
        .groupBy("COUNTRY", F.col("left_name").alias("name"))
        .agg(F.min(F.struct((-F.col("score")).alias("order"), "CPRO", "CPRO_NAME", "score")).alias("best"))
    )
    return labels.join(best, ["COUNTRY", "name"], "left").select(
        "COUNTRY", "label", province_code_from_label("label").cast("int").alias("label_cpro"), "rows", "best.CPRO", "best.CPRO_NAME", "best.score"
    )
