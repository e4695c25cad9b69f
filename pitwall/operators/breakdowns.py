"""Profile of free-form score breakdowns: their fields, values, and how winners differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def members(objects: DataFrame) -> DataFrame:
    """One row per member of each JSON object in the variant column `value`.

    The member's name is added to `field` with a dot; other columns stay.
    """
    rest = [c for c in objects.columns if c not in ("field", "value")]
    exploded = objects.lateralJoin(
        objects.sparkSession.tvf.variant_explode(F.col("value").outer()).select(
            F.col("key").alias("_key"), F.col("value").alias("_value")
        )
    )
    return exploded.select(*rest, F.concat_ws(".", "field", "_key").alias("field"), F.col("_value").alias("value"))


def breakdown_profile(sides: DataFrame) -> DataFrame:
    """Statistics of every field of the score breakdowns per year.

    Members of nested objects are fields named with dots.  True and false count as 1 and 0.
    """
    both = sides.groupBy("match_key").agg(
        F.max(F.when(F.col("alliance_color") == "red", F.col("score"))).alias("red"),
        F.max(F.when(F.col("alliance_color") == "blue", F.col("score"))).alias("blue"),
    )
    own, other = (
        F.when(F.col("alliance_color") == "red", F.col(a)).otherwise(F.col(b))
        for a, b in (("red", "blue"), ("blue", "red"))
    )
    played = (F.col("red") != -1) & (F.col("blue") != -1)
    level = (
        sides.join(both, "match_key")
        .select(
            F.substring("match_key", 1, 4).try_cast("int").alias("year"),
            F.when(played, F.signum(own - other)).alias("result"),
            F.lit(None).cast("string").alias("field"),
            F.try_parse_json("score_breakdown").alias("value"),
        )
        .filter(F.schema_of_variant("value").startswith("OBJECT"))
    )
    found = None
    # One step per level of nesting, for the objects that are left.
    while found is None or not level.isEmpty():
        level = members(level).withColumn("kind", F.schema_of_variant("value"))
        values = level.filter(~F.col("kind").startswith("OBJECT")).select(
            "year",
            "result",
            "field",
            F.when(F.col("kind") == "BOOLEAN", F.try_variant_get("value", "$", "boolean").cast("double"))
            .when(~F.col("kind").startswith("ARRAY") & ~F.col("kind").isin("STRING", "VOID"),
                  F.try_variant_get("value", "$", "double"))
            .alias("number"),
        )
        found = values if found is None else found.unionByName(values)
        level = level.filter(F.col("kind").startswith("OBJECT")).drop("kind")
    return found.groupBy("year", "field").agg(
        F.count("*").alias("n_sides"),
        F.count("number").alias("n_numbers"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean_value"),
        F.avg(F.when(F.col("result") == 1, F.col("number"))).alias("mean_won"),
        F.avg(F.when(F.col("result") == -1, F.col("number"))).alias("mean_lost"),
    )
