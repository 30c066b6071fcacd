"""Groups of meters that use energy at the same times of day and week, whatever their size.

A meter's shape is its mean energy in each hour of working days and of weekends, as a share of their
mean. Meters of equal shape count as one weighted shape. Groups start from shapes that lie far apart,
and each moves to the mean of its members until none moves any more. Only the groups' centres and
sizes reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.calendar import day_of_week, hour_of_day, is_weekend
from loadcast.sources.feeds import is_hourly_file

SLOTS = 48
STILL = 1e-7

Centre = list[float]


def load_shapes(clean: DataFrame) -> DataFrame:
    """One row per hourly meter; ``shape`` is NULL where an hour has no readings or the mean isn't positive."""
    slot = hour_of_day("ts") + 24 * is_weekend(day_of_week("ts"))
    means = clean.where(is_hourly_file()).groupBy("meter_id", slot.alias("slot")).agg(
        F.avg("energy").alias("energy"), F.min("building_code").alias("building_code")
    )
    meters = means.groupBy("meter_id").agg(
        F.min("building_code").alias("building_code"),
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "energy"))), lambda s: s["energy"]).alias("_means"),
        F.avg("energy").alias("_mean"),
    )
    shape = F.when((F.size("_means") == SLOTS) & (F.col("_mean") > 0), F.transform("_means", lambda x: x / F.col("_mean")))
    return meters.select("meter_id", "building_code", shape.alias("shape"))


def _distance(centre: Column) -> Column:
    squares = F.zip_with("shape", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[Centre]) -> Column:
    """``off`` and ``at`` of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(F.lit(c)).alias("off"), F.lit(i).alias("at")) for i, c in enumerate(centres)]))


def _filled_up(shapes: DataFrame, centres: list[Centre], groups: int) -> list[Centre]:
    """``centres`` and then, up to ``groups``, the shape that lies farthest from all of them."""
    centres = list(centres)
    while len(centres) < groups:
        off = _nearest(centres)["off"].alias("off")
        last = shapes.select(off, "shape").agg(F.max(F.struct("off", "shape")).alias("last")).first()["last"]
        if not last["off"]:
            break
        centres.append(list(last["shape"]))
    return centres


def shape_groups(meters: DataFrame, groups: int = 8) -> DataFrame:
    """Add ``group_no``, from 1 by falling number of members, and ``distance`` to the group's mean shape.

    With fewer distinct shapes than ``groups`` each gets a group. A group that loses all members starts
    again from the shape farthest from its centre.
    """
    shapes = meters.where("shape IS NOT NULL").groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("meter_id").alias("first")).persist()
    least = shapes.agg(F.min("shape")).first()[0]
    if least is None:
        shapes.unpersist()
        return meters.withColumns({"group_no": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    centres = _filled_up(shapes, [list(least)], groups)

    sums = [F.sum(F.col("shape")[i] * F.col("n")) / F.sum("n") for i in range(SLOTS)]
    while True:
        found = shapes.withColumn("at", _nearest(centres)["at"]).groupBy("at").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.array(*sums).alias("mean"))
        members = {r["at"]: r for r in found.collect()}
        means = [list(members[i]["mean"]) for i in sorted(members)]
        if len(means) < len(centres):
            centres = _filled_up(shapes, means, len(centres))
            continue
        moved = max(abs(a - b) for old, new in zip(centres, means) for a, b in zip(old, new))
        if moved <= STILL:
            break
        centres = means
    shapes.unpersist()

    ranked = sorted(members, key=lambda i: (-members[i]["n"], members[i]["first"]))
    numbers = F.array(*[F.lit(ranked.index(i) + 1) for i in range(len(centres))])
    at = F.when(F.col("shape").isNotNull(), _nearest(centres)["at"])
    own = F.array(*[F.lit(m) for m in means])
    return meters.withColumn("_at", at).withColumns({"group_no": F.get(numbers, F.col("_at")), "distance": _distance(F.get(own, F.col("_at")))}).drop("_at")
