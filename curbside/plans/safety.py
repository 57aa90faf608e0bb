"""Where and how often crashes happen, judged from the accident tickets written at them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.components import connected_components

EARTH_METRES = 6_371_000.0
DAY_SECONDS = 86_400


def is_finite(value: Column | str) -> Column:
    """Whether a number is neither NULL, NaN nor infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def grid_cell(degrees: str) -> Column:
    """The cell of 0.001 degrees that a coordinate lies in, by its decimal value as shown."""
    return (F.floor(F.col(degrees).try_cast("decimal(38,25)"), F.lit(3)) * 1000).cast("bigint")


def accident_hotspots(tickets: DataFrame) -> DataFrame:
    """Areas where accident tickets concentrate: lat_cell, lon_cell, cells, accidents and sites.

    A cell of 0.001 by 0.001 degrees is hot if it has at least the mean number of accidents of all cells
    with any. Hot cells that touch, also at a corner, are one hotspot, named by its southernmost cell (the
    westernmost of several). Tickets without finite coordinates do not count.
    """
    placed = tickets.where(F.col("accident") & is_finite("latitude") & is_finite("longitude"))
    cell = F.struct(grid_cell("latitude").alias("lat"), grid_cell("longitude").alias("lon")).alias("cell")
    sites = placed.select(cell, "location").where("cell.lat IS NOT NULL AND cell.lon IS NOT NULL").groupBy("cell", "location")
    sites = sites.agg(F.count(F.lit(1)).alias("accidents")).checkpoint()
    counts = sites.groupBy("cell").agg(F.sum("accidents").alias("accidents"))
    cells, accidents = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("accidents"), F.lit(0))).first()
    hot = counts.where(F.col("accidents") * cells >= accidents).select("cell").checkpoint()

    # Four of a cell's eight neighbours; the others have it as theirs.
    steps = F.array(*[F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    beside = hot.select("cell", F.explode(steps).alias("step")).select(
        F.col("cell").alias("a"), F.struct((F.col("cell.lat") + F.col("step.lat")).alias("lat"), (F.col("cell.lon") + F.col("step.lon")).alias("lon")).alias("b")
    )
    touching = beside.join(hot.withColumnRenamed("cell", "b"), "b", "left_semi")
    areas = hot.join(connected_components(touching).withColumnRenamed("node", "cell"), "cell", "left")
    areas = areas.select("cell", F.coalesce("component", "cell").alias("area"))
    return sites.join(areas, "cell").groupBy(F.col("area.lat").alias("lat_cell"), F.col("area.lon").alias("lon_cell")).agg(
        F.count_distinct("cell").alias("cells"), F.sum("accidents").alias("accidents"), F.count_distinct("location").alias("sites")
    )


def metres_between(a: str, b: str) -> Column:
    """Great-circle distance of two structs with latitude and longitude in degrees."""
    half = [F.pow(F.sin((F.radians(f"{b}.{c}") - F.radians(f"{a}.{c}")) / 2), 2) for c in ("latitude", "longitude")]
    square = half[0] + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * half[1]
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def earth_position() -> list[Column]:
    """Metres from the Earth's centre along three axes, so that distances hold at any latitude."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_METRES * axis for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def shared_cells(moments: DataFrame, reach: int, metres: float) -> DataFrame:
    """`moments` (seconds, latitude, longitude) once for each cell of space and time, c0 to c3, it counts for.

    These are its own cell and those that begin within reach after it. Cells are four times as wide as the
    reach, so most moments have one or two, and any two within reach of each other share one.
    """
    axes = [(axis, 1.001 * metres) for axis in earth_position()] + [(F.col("seconds"), max(1, reach))]
    for i, (at, far) in enumerate(axes):
        moments = moments.withColumn(f"c{i}", F.explode(F.sequence(F.floor(at / (4 * far)), F.floor((at + far) / (4 * far)))))
    return moments


def accident_crashes(tickets: DataFrame, minutes: int = 30, metres: float = 100.0) -> DataFrame:
    """Crashes that accident tickets were written at: crash_id, tickets, first_ticket, last_ticket, agencies.

    Tickets at most `minutes` and `metres` apart belong to one crash, also through a chain of others. One
    without date, time or finite coordinates is a crash of its own. Tickets are gathered in spots of space and
    time so small that all in one belong together. Then spots are linked, once for any two with near tickets,
    so that links grow with the tickets and not with how many share a place over the years.
    """
    moment = F.expr("timestampadd(SECOND, issue_time, CAST(issue_date AS TIMESTAMP_NTZ))")
    seconds = F.datediff("issue_date", F.lit("1970-01-01")).cast("bigint") * DAY_SECONDS + F.col("issue_time")
    reach = minutes * 60
    # The longest straight line in a spot is a little shorter than the chord of an arc of so many metres.
    width = 0.999 * 2 * EARTH_METRES * math.sin(min(metres / (2 * EARTH_METRES), math.pi / 2)) / math.sqrt(3)
    placed = F.col("ticket_id").isNotNull() & F.col("seconds").isNotNull() & is_finite("latitude") & is_finite("longitude")
    corner = [F.floor(axis / width) for axis in earth_position()] + [F.floor(F.col("seconds") / max(1, reach))]
    spot = F.struct(*[F.when(placed, c).alias(f"s{i}") for i, c in enumerate(corner)], F.when(~placed, F.col("ticket_id")).alias("alone"))
    accidents = tickets.where("accident").select(
        "ticket_id", "issuing_agency_code", moment.alias("moment"), seconds.alias("seconds"), "latitude", "longitude"
    ).withColumn("spot", spot).checkpoint()

    moments = accidents.where("spot.s0 IS NOT NULL").select("spot", "seconds", "latitude", "longitude").distinct()
    cells = [f"c{i}" for i in range(4)]
    near = shared_cells(moments, reach, metres).select(*cells, F.struct("spot", "seconds", "latitude", "longitude").alias("a"))
    pairs = near.join(near.withColumnRenamed("a", "b"), cells).where(
        (F.col("a.spot") < F.col("b.spot")) & (F.abs(F.col("a.seconds") - F.col("b.seconds")) <= reach) & (metres_between("a", "b") <= metres)
    )
    crashes = connected_components(pairs.select(F.col("a.spot").alias("a"), F.col("b.spot").alias("b"))).withColumnRenamed("node", "spot")
    return accidents.join(crashes, "spot", "left").groupBy(F.coalesce("component", "spot").alias("crash")).agg(
        F.min("ticket_id").alias("crash_id"), F.count(F.lit(1)).alias("tickets"), F.min("moment").alias("first_ticket"),
        F.max("moment").alias("last_ticket"), F.count_distinct("issuing_agency_code").alias("agencies"),
    ).drop("crash")
