"""Removal of lines that many sites repeat: notices, menus, licences.

A HyperLogLog sketch of the sites per line hash is merged by aggregation, so a
line on every page costs one small sketch per task. Lines whose estimate is near
the threshold get an exact distinct count. A line counts as boilerplate only if
it also stands in as many different texts; a text that was copied to many sites
as it is counts once, so its lines are left for deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 8
NEAR = 0.25
"""Estimates within this share of the threshold are counted exactly."""


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` (hash) and ``sites`` of every line on ``min_sites`` sites or more, in as many different texts.

    More documents never turn a boilerplate line back into an ordinary one. Lines
    without a word are never boilerplate. A null site counts as none.
    """
    lines = docs.select(F.col(site_col).cast("string").alias("site"), F.xxhash64(text_col).alias("text"), F.explode(F.transform(
        _lines(F.col(text_col)), lambda x: F.when(x.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(x)))).alias("line")
    ).where("line is not null and site is not null")

    spread = (lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint())
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (lines.join(near.select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("*").alias("exact")))
    texts = (lines.join(spread.select("line"), "line", "left_semi")
             .groupBy("line", "text").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("*").alias("texts")))
    return (spread.join(exact, "line", "left").join(texts, "line")
            .select("line", F.coalesce("exact", "sites").alias("sites"), "texts")
            .where((F.col("sites") >= min_sites) & (F.col("texts") >= min_sites))
            .select("line", "sites"))


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of the text; all rows and columns stay.

    A text without such lines, a null text included, is unchanged; one of nothing
    else becomes empty. Rows that share an id are treated alike. An empty table
    stays empty.
    """
    bad = boilerplate_lines(docs, site_col, text_col, min_sites).select("line").checkpoint()
    found = (docs.select(F.col(id_col).alias("id"),
                         F.explode(F.transform(_lines(F.col(text_col)), lambda x: F.xxhash64(x))).alias("line"))
             .distinct().join(bad, "line", "left_semi")
             .groupBy("id").agg(F.collect_set("line").alias("lines")))
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    kept = F.when(F.col("lines").isNull(), F.col(f"row.`{text_col}`")).otherwise(F.array_join(F.filter(
        _lines(F.col(f"row.`{text_col}`")), lambda x: ~F.array_contains("lines", F.xxhash64(x))), "\n"))
    return (rows.join(found, rows["id"].eqNullSafe(found["id"]), "left")
            .select(*[kept.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]))
