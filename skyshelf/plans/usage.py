"""What recorded use of instances costs, and how many instances are worth reserving.

Moments are whole microseconds since 1970 (UTC), so results do not depend on the session's time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["cloud", "region", "instance"]
HOUR, DAY = 3_600_000_000, 86_400_000_000
#: A type is spread over tasks if it has more than so many times the records of an average partition.
LARGE = 1


def _begin(day: Column) -> Column:
    """The moment at which a day begins."""
    return F.unix_date(day).cast("long") * DAY


def _day(moment: Column) -> Column:
    return F.date_from_unix_date(F.floor(moment / DAY).cast("int"))


def use_spans(records: DataFrame) -> DataFrame:
    """``KEY, begin, end, quantity`` of the records that have ended after they began and count an instance at least."""
    spans = records.select(*KEY, F.unix_micros("started_at").alias("begin"), F.unix_micros("ended_at").alias("end"), "quantity")
    return spans.where((F.col("end") > F.col("begin")) & (F.col("quantity") > 0))


def _common(begin: Column, end: Column, since: Column, until: Column) -> Column:
    """Hours that two spans have in common."""
    return F.greatest(F.least(end, until) - F.greatest(begin, since), F.lit(0)) / HOUR


def usage_cost_by_month(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hours, hours without a price and cost of each instance type's use per calendar month.

    A price holds from the snapshot that lists the instance until the next one that does. Each type's prices are one
    array, as long as its snapshots are many, so use is joined once and never sorted by time; a type that holds a large
    part of all records is split over tasks like any skewed join.
    """
    prices = catalog.select(*KEY, "snapshot_date", "price_hour").groupBy(*KEY, "snapshot_date").agg(F.max("price_hour").alias("price"))
    until = F.lead(_begin(F.col("snapshot_date"))).over(Window.partitionBy(*KEY).orderBy("snapshot_date"))
    steps = prices.withColumns(
        {"since": _begin(F.col("snapshot_date")), "until": F.coalesce(until, F.lit((1 << 63) - 1))})
    steps = steps.where(F.col("price").isNotNull()).groupBy(*KEY).agg(F.collect_list(F.struct("since", "until", "price")).alias("prices"))
    spans = use_spans(records)
    months = F.sequence(F.trunc(_day(F.col("begin")), "month"), F.trunc(_day(F.col("end") - 1), "month"), F.expr("interval 1 month"))
    parts = spans.withColumn("month", F.explode(months)).withColumns({
        "begin": F.greatest("begin", _begin(F.col("month"))), "end": F.least("end", _begin(F.add_months("month", 1)))})
    begin, end = F.col("begin"), F.col("end")
    add = lambda value: F.coalesce(F.aggregate("prices", F.lit(0.0), lambda total, p: total + value(p)), F.lit(0.0))
    hours = lambda p: _common(begin, end, p["since"], p["until"])
    paid = parts.join(steps, KEY, "left").select(
        *KEY, "month", F.col("quantity"), ((end - begin) / HOUR).alias("hours"),
        add(hours).alias("priced"), add(lambda p: hours(p) * p["price"]).alias("usd"))
    total = lambda value: F.sum(F.col("quantity") * value)
    return paid.groupBy(*KEY, "month").agg(
        total(F.col("hours")).alias("hours"), total(F.col("hours") - F.col("priced")).alias("unpriced_hours"),
        total(F.col("usd")).alias("usd"))


def reservation_plan(records: DataFrame, begin: date, end: date, share: float = 0.6) -> DataFrame:
    """How many instances of each type to reserve from ``begin`` up to ``end``, if a reserved one costs ``share`` of the
    hourly price all the time.

    One more reserved instance pays off if more than that share of the time at least so many run. How many run is a
    running sum over starts and ends. Each record is shuffled once, to the task that has all records of its type. Only
    types with more records than an average partition are spread over the days instead. There are fewer of these than
    partitions, so their list stays small however many records or types there are.
    """
    first, last = (int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) * 1_000_000 for d in (begin, end))
    spans = use_spans(records).withColumns({"begin": F.greatest("begin", F.lit(first)), "end": F.least("end", F.lit(last))})
    spans = spans.where(F.col("begin") < F.col("end"))
    # types that share a hash are counted and spread together, which changes no result
    spans = spans.withColumn("type", F.xxhash64(*KEY))
    sizes = spans.groupBy("type").count()
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    average = sizes.agg((F.sum("count") / partitions).alias("average"))
    large = F.broadcast(sizes.join(F.broadcast(average), F.col("count") > LARGE * F.col("average")).select("type"))
    # a fixed number of partitions is never merged into fewer, as each record grows to two changes that are sorted twice
    whole = spans.join(large, "type", "left_anti").select(*KEY, "begin", "end", "quantity").repartition(partitions, *KEY)
    spread = spans.join(large, "type", "left_semi")
    period = last - first
    return _reservations(_levels(_changes(whole, last), last), period, share).unionByName(
        _reservations(_levels_by_day(_changes(spread, last), last), period, share))


def _changes(spans: DataFrame, last: int) -> DataFrame:
    """``KEY, at, n``: by how many the running instances change at each start and end before ``last``."""
    change = F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.col("quantity").alias("n")), F.struct(F.col("end").alias("at"), (-F.col("quantity")).alias("n"))))
    return spans.select(*KEY, change.alias("c")).select(*KEY, "c.at", "c.n").where(F.col("at") < last)


def _levels(changes: DataFrame, last: int) -> DataFrame:
    """``KEY, running, time``: how many run after each change, and for how long."""
    # changes of the same moment share one sum, and only the last of them takes time
    in_type = Window.partitionBy(*KEY).orderBy("at")
    return changes.select(
        *KEY, F.sum("n").over(in_type).alias("running"), (F.lead("at", 1, last).over(in_type) - F.col("at")).alias("time"))


def _levels_by_day(changes: DataFrame, last: int) -> DataFrame:
    """The same as ``_levels``, summed per day on top of what runs when the day begins, so that no task gets all changes
    of a type. Only days on which something starts or ends count, so that the work grows with the records and not with
    the length of the period."""
    changes = changes.groupBy(*KEY, "at").agg(F.sum("n").alias("n")).withColumn("day", F.floor(F.col("at") / DAY))
    # each of a type's days has an entry at its beginning, with what runs then and when the type's next such day begins
    by_day = Window.partitionBy(*KEY).orderBy("day")
    daily = changes.groupBy(*KEY, "day").agg(F.sum("n").alias("n"))
    begun = daily.select(
        *KEY, "day", (F.col("day") * DAY).alias("at"),
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n"),
        F.coalesce(F.lead("day").over(by_day) * DAY, F.lit(last)).alias("until"))
    entries = begun.unionByName(changes, allowMissingColumns=True)
    # entries of the same moment share one sum, and only the last of them takes time
    in_day = Window.partitionBy(*KEY, "day").orderBy("at")
    level = entries.select(
        *KEY, F.sum("n").over(in_day).alias("running"),
        (F.coalesce(F.lead("at").over(in_day), F.max("until").over(in_day)) - F.col("at")).alias("time"))
    return level.groupBy(*KEY, "running").agg(F.sum("time").alias("time"))


def _reservations(level: DataFrame, period: int, share: float) -> DataFrame:
    """The reservations with the lowest cost, by how long each number of instances runs. A number may have many rows."""
    level = level.where((F.col("running") > 0) & (F.col("time") > 0))
    # at least so many run for this long; the next lower level says up to which number this holds
    down = Window.partitionBy(*KEY).orderBy(F.desc("running"))
    level = level.withColumns({"as_many": F.sum("time").over(down), "lower": F.coalesce(F.lead("running").over(down), F.lit(0))})
    pays = F.col("as_many") > share * period
    cost = F.when(pays, share * period).otherwise(F.col("as_many")) * (F.col("running") - F.col("lower"))
    # summed from the highest level down, so a type's last row has the sums of all its levels
    out = level.select(
        *KEY, "lower", F.max("running").over(down).alias("peak"), (F.sum(F.col("running") * F.col("time")).over(down) / HOUR).alias("hours"),
        F.coalesce(F.max(F.when(pays, F.col("running"))).over(down), F.lit(0)).alias("reserved"), (F.sum(cost).over(down) / HOUR).alias("cost"))
    saving = F.when(F.col("reserved") > 0, 1 - F.col("cost") / F.col("hours")).otherwise(0.0)
    return out.where(F.col("lower") == 0).select(*KEY, "peak", "hours", "reserved", saving.alias("saving"))
