"""As-of lookup: what was in force for a key at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(asked: DataFrame, versions: DataFrame, key: str, moment: str, values: list[str]) -> DataFrame:
    """For each (key, moment) asked for, the values of the latest version at or before that moment.

    Both sides are lined up by time and the last version is carried forward, so
    the work grows with the rows of a key, not with the pairs of questions and
    versions. ``versions`` has one row for each key and moment. Questions
    without a version by then are left out.
    """
    held = F.struct(*values)
    lined_up = (versions.select(key, moment, F.lit(0).alias("_asks"), held.alias("_held"))
                .unionByName(asked.select(key, moment, F.lit(1).alias("_asks"),
                                          F.lit(None).cast(versions.select(held.alias("h")).schema["h"].dataType).alias("_held"))))
    so_far = Window.partitionBy(key).orderBy(moment, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lined_up.withColumn("_held", F.last("_held", ignorenulls=True).over(so_far))
            .where("_asks = 1 and _held is not null").select(key, moment, "_held.*"))
