"""Placing workloads on the cheapest instances that meet their needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators.fitting import first_fitting, in_order, useful_offers
from ..schema import SCOPE
from ..session import cut_lineage
from . import views

HOURS_PER_MONTH = 730
NEEDS = ["vcpus", "ram_gib", "storage_gb", "net_gbitps"]
ORDER = ["price_hour", "region", "instance"]


def valid_days(scopes: DataFrame, days: DataFrame) -> DataFrame:
    """For each of the ``days`` and each cloud and region the last snapshot begun by then, as ``day`` and the scope.

    Every snapshot stands for the days up to the next one, so days and snapshots meet in a join on equal days.
    """
    last = days.agg(F.max("day").alias("last")).first()["last"]
    until = F.lead("snapshot_date").over(Window.partitionBy("cloud", "region").orderBy("snapshot_date"))
    spans = scopes.select(*SCOPE).distinct().withColumn("until", F.coalesce(F.date_sub(until, 1), F.lit(last).cast("date")))
    spans = spans.where(F.col("snapshot_date") <= F.col("until"))
    return spans.select(*SCOPE, F.explode(F.sequence("snapshot_date", "until")).alias("day")).join(days, "day", "left_semi")


def place_workloads(workloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each workload's cheapest comparable instance per cloud, over all regions, at the prices valid on its date.

    An instance fits if it has at least the vCPUs, memory, local storage and network asked for, and the architecture,
    whatever its case. NULL asks for nothing, nor does a storage or network of 0. Equal prices go by region, then name.
    Workloads that no instance of a cloud fits have no row for it.
    """
    priced = views.comparable_instances(catalog).where(F.col("price_hour") > 0).select(
        *SCOPE, "instance", "price_hour", *NEEDS, F.lower("arch").alias("arch"))
    offers = useful_offers(priced, SCOPE, ORDER, ["arch"], NEEDS)
    valid = cut_lineage(valid_days(catalog, workloads.select(F.col("as_of").alias("day")).distinct()), "valid-snapshots")
    # the snapshots valid in a cloud change when its next one begins, so days with the same latest one share their offers
    periods = valid.groupBy("day", "cloud").agg(F.max("snapshot_date").alias("period"))
    first_days = periods.groupBy("cloud", "period").agg(F.min("day").alias("day"))
    offers = offers.join(valid.join(first_days, ["day", "cloud"]).drop("day"), SCOPE)
    offers = in_order(useful_offers(offers, ["cloud", "period"], ORDER, ["arch"], NEEDS), ["cloud", "period"], ORDER)
    some = lambda need: F.when(F.col(need) != 0, F.col(need))
    needs = {"vcpus": F.col("vcpus"), "ram_gib": F.col("ram_gib"), "storage_gb": some("storage_gb"), "net_gbitps": some("net_gbitps")}
    arch = F.lower("arch")
    suited = F.filter("offers", lambda offer: arch.isNull() | (offer["arch"] == arch))
    found = workloads.join(periods, F.col("as_of") == F.col("day")).join(offers, ["cloud", "period"]).select(
        "workload_id", "cloud", first_fitting(suited, needs).alias("offer")).where(F.col("offer").isNotNull())
    return found.select(
        "workload_id", "cloud", "offer.region", "offer.snapshot_date", "offer.instance", "offer.price_hour",
        round_half_up(F.col("offer.price_hour") * HOURS_PER_MONTH).alias("usd_month"))
