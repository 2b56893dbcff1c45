"""ZIP-to-county crosswalk: repair, resolve to one county per ZIP, look up, check.

The crosswalk is many-to-many with a residential share per line.  Every
per-ZIP choice is an aggregate (``min_by`` with an explicit ordering key), so
it combines map-side and needs no sort; file order is the ``line_no`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyhealth.functions import nan_to_null, pad_code
from countyhealth.session import materialize

RATIOS = ("res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")


def padded_crosswalk(zip_county: DataFrame) -> DataFrame:
    """Crosswalk lines with ZIP and county padded to five characters and NaN ratios as NULL."""
    present = [r for r in RATIOS if r in zip_county.columns]
    return zip_county.select(
        "line_no", pad_code(F.col("zip")).alias("zip"), pad_code(F.col("county")).alias("county"),
        *[nan_to_null(F.col(r)).alias(r) for r in present],
    )


def pad_codes(zip_county: DataFrame) -> DataFrame:
    """One row per crosswalk line: line_no and the padded zip and county."""
    return zip_county.select("line_no", pad_code(F.col("zip")).alias("zip"), pad_code(F.col("county")).alias("county"))


def dominant_county(crosswalk: DataFrame) -> DataFrame:
    """One row per ZIP: the line with the largest residential share.

    Null shares rank last; ties, and ZIPs whose shares are all null, go to the
    lowest line number.  The winner may hold less than half of the ZIP.
    """
    ratio = F.col("res_ratio")
    rank_key = F.struct(ratio.isNull().alias("missing"), F.coalesce(-ratio, F.lit(0.0)).alias("neg"),
                        F.col("line_no").alias("line_no"))
    best = F.min_by(F.struct("county", "res_ratio", "line_no"), rank_key).alias("_best")
    return crosswalk.groupBy("zip").agg(best).select("zip", "_best.county", "_best.res_ratio", "_best.line_no")


def first_per_key(crosswalk: DataFrame, key: str = "zip") -> DataFrame:
    """One row per ZIP: the county and line number of its first line in file order."""
    first = F.min_by(F.struct("county", "line_no"), F.col("line_no")).alias("_first")
    return crosswalk.groupBy(key).agg(first).select(key, "_first.county", "_first.line_no")


def zip_lookup(crosswalk: DataFrame) -> DataFrame:
    """The ZIP -> county lookup used by the joins: the dominant county when shares exist, else file order."""
    if "res_ratio" in crosswalk.columns:
        chosen = dominant_county(crosswalk)
    else:
        chosen = first_per_key(crosswalk)
    return chosen.select(F.col("zip").alias("ZipCode"), F.col("county").alias("FIPS_Code"))


def crosswalk_lookup(facts: DataFrame, lookup: DataFrame, key: str = "ZipCode") -> DataFrame:
    """Pad ``key`` and attach ``FIPS_Code`` by a many-to-one left join; the row count is unchanged.

    The lookup holds one row per ZIP.  The planner (and adaptive execution,
    from the measured size of the lookup) broadcasts it when it fits under the
    broadcast threshold and falls back to a shuffle join beyond it.
    """
    padded = facts.withColumn(key, pad_code(F.col(key)))
    return padded.join(lookup, key, "left")


def first_line_per_pair(crosswalk: DataFrame) -> DataFrame:
    """Per (zip, county), the line with the lowest line number."""
    cols = [c for c in crosswalk.columns if c not in ("zip", "county")]
    first = F.min_by(F.struct(*cols), F.col("line_no")).alias("_first")
    return crosswalk.groupBy("zip", "county").agg(first).select("zip", "county", "_first.*")


def apportion_shares(crosswalk: DataFrame) -> DataFrame:
    """Per (zip, county), the county's share of the ZIP by residential ratio.

    Null or NaN ratios count 0; when a ZIP's ratios sum to 0 its counties get
    equal shares.  Shares of a ZIP sum to 1.
    """
    pairs = first_line_per_pair(crosswalk).withColumn("_r", F.coalesce(F.col("res_ratio"), F.lit(0.0)))
    per_zip = pairs.groupBy("zip").agg(F.sum("_r").alias("_sum"), F.count("*").alias("_n"))
    return pairs.join(per_zip, "zip").select(
        "zip", "county",
        F.when(F.col("_sum") > 0, F.col("_r") / F.col("_sum")).otherwise(1.0 / F.col("_n")).alias("share"),
    )


def split_zips(crosswalk: DataFrame) -> DataFrame:
    """ZIPs spanning two or more counties with their top two residential shares and whether they tie."""
    pairs = first_line_per_pair(crosswalk)
    ranked = pairs.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("zip").orderBy(F.desc_nulls_last("res_ratio"), "line_no")),
    )
    top = ranked.where(F.col("_rank") <= 2).groupBy("zip").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("res_ratio"))).alias("top_share"),
        F.max(F.when(F.col("_rank") == 2, F.col("res_ratio"))).alias("second_share"),
    )
    counts = pairs.groupBy("zip").agg(F.count("*").alias("counties")).where(F.col("counties") >= 2)
    dom = dominant_county(crosswalk).select("zip", F.col("county").alias("top_county"))
    return (
        counts.join(top, "zip").join(dom, "zip")
        .select("zip", "counties", "top_county", "top_share", "second_share",
                F.coalesce(F.col("top_share") == F.col("second_share"), F.lit(False)).alias("tie"))
    )


def validation_report(zip_county: DataFrame) -> DataFrame:
    """Per padded ZIP: lines, repeated lines, lines missing a residential share, share sums."""
    lines = zip_county.select(
        "line_no", pad_code(F.col("zip")).alias("zip"), pad_code(F.col("county")).alias("county"),
        *[F.col(r) for r in RATIOS],
    )
    # A line repeats an earlier one when zip, county and every ratio are equal
    # (NaN equal to NaN, null to null); the earliest copy is kept.
    same = ["zip", "county", *[F.coalesce(F.col(r).cast("string"), F.lit("\u0000null")) for r in RATIOS]]
    copy_rank = F.row_number().over(Window.partitionBy(*same).orderBy("line_no"))
    marked = lines.withColumn("_copy", copy_rank > 1)
    res = nan_to_null(F.col("res_ratio"))
    tot = nan_to_null(F.col("tot_ratio"))
    return marked.groupBy("zip").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("_copy"), 1)).alias("repeated"),
        F.count(F.when(res.isNull(), 1)).alias("missing_res"),
        F.sum(F.when(~F.col("_copy"), res)).alias("res_sum"),
        F.sum(F.when(~F.col("_copy"), tot)).alias("tot_sum"),
    )


def connected_regions(crosswalk: DataFrame) -> DataFrame:
    """Counties grouped into regions linked by shared ZIPs (connected components).

    In each round a county takes the smallest label around it, its old region takes that label too, and then every
    county moves on to the label of its label.  So labels jump along long chains, and rounds grow with the logarithm
    of the longest one; they go on until no label changes.  Each round is written to the checkpoint folder.  Returns
    county, region (smallest county code of the component) and region_size.
    """
    links = materialize(crosswalk.select("zip", "county").where(F.col("county").isNotNull()).distinct(), "links")
    labels = materialize(links.select("county").distinct().withColumn("region", F.col("county")), "labels")
    while True:
        around = links.join(labels, "county")
        least = around.groupBy("zip").agg(F.min("region").alias("least"))
        near = around.join(least, "zip").select("county", "region", "least")
        hooked = near.select("county", F.col("least").alias("region")).union(near.select("region", "least")).union(labels)
        hooked = materialize(hooked.groupBy("county").agg(F.min("region").alias("region")), "labels")
        jump = hooked.select(F.col("county").alias("region"), F.col("region").alias("further"))
        moved = materialize(hooked.join(jump, "region").select("county", F.col("further").alias("region")), "labels")
        old = labels.withColumnRenamed("region", "old")
        changed = not moved.join(old, "county").where(F.col("region") != F.col("old")).isEmpty()
        labels = moved
        if not changed:
            break
    sizes = labels.groupBy("region").agg(F.count(F.lit(1)).alias("region_size"))
    return labels.join(sizes, "region").select("county", "region", "region_size")
