"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler calls; each one reads its inputs from
``base_dir`` and returns a lazy DataFrame (sinks also write their output). The
work itself lives in ``plans`` (views, analyses, snapshot comparison, checks,
publishing), ``providers`` (one module per cloud) and ``sources`` (landed
feeds, documentation pages, price lists, sinks); the functions here only wire
tables to them.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import analyses, checks, diff, expected_price as prices, placement, publish, refresh, usage, views
from .providers import aws, azure, fx, gcp, hetzner, oracle, ovh, stackit
from .providers.aws_specs import retired_specs
from .providers.oracle_shapes import shape_tables
from .session import cut_lineage, scratch_dir, table_path
from .sources import choice, feeds, html_pages, price_list_lines, sinks
from .sources.tables import read_bench_scores, read_catalog, read_table

log = logging.getLogger(__name__)


def _cat(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_catalog(spark, base_dir)


# Views
def comparable_instances(spark, base_dir):
    return views.comparable_instances(_cat(spark, base_dir))


def family_representatives(spark, base_dir):
    return views.family_representatives(_cat(spark, base_dir))


def accelerated_instances(spark, base_dir):
    return views.accelerated_instances(_cat(spark, base_dir))


def shared_instances(spark, base_dir):
    return views.shared_instances(_cat(spark, base_dir))


# Analyses
def cloud_overview(spark, base_dir):
    return analyses.cloud_overview(_cat(spark, base_dir))


def newest_families(spark, base_dir):
    return analyses.newest_families(_cat(spark, base_dir))


def cheapest_match(spark, base_dir):
    return analyses.cheapest_match(_cat(spark, base_dir))


def cheapest_region_for_shape(spark, base_dir):
    return analyses.cheapest_region_for_shape(_cat(spark, base_dir))


def type_growth(spark, base_dir):
    return analyses.type_growth(_cat(spark, base_dir))


def network_value_trend(spark, base_dir):
    return analyses.network_value_trend(_cat(spark, base_dir))


def gpu_price_comparison(spark, base_dir):
    return analyses.gpu_price_comparison(_cat(spark, base_dir))


def kv_node_value(spark, base_dir):
    return analyses.kv_node_value(_cat(spark, base_dir))


def kv_node_pareto_front(spark, base_dir):
    return analyses.kv_node_pareto_front(_cat(spark, base_dir))


def vendor_mix(spark, base_dir):
    return analyses.vendor_mix(_cat(spark, base_dir))


def core_count_trend(spark, base_dir):
    return analyses.core_count_trend(_cat(spark, base_dir))


def normalized_benchmark_value(spark, base_dir):
    return analyses.normalized_benchmark_value(_cat(spark, base_dir), read_bench_scores(spark, base_dir))


def normalized_query_time_value(spark, base_dir):
    return analyses.normalized_query_time_value(_cat(spark, base_dir), read_bench_scores(spark, base_dir))


def memory_capacity_value(spark, base_dir):
    return analyses.memory_capacity_value(_cat(spark, base_dir))


def memory_bandwidth_value(spark, base_dir):
    return analyses.memory_bandwidth_value(_cat(spark, base_dir))


def network_value(spark, base_dir):
    return analyses.network_value(_cat(spark, base_dir))


def ssd_capacity_value(spark, base_dir):
    return analyses.ssd_capacity_value(_cat(spark, base_dir))


def ssd_iops_per_device(spark, base_dir):
    return analyses.ssd_iops_per_device(_cat(spark, base_dir))


def accelerator_value(spark, base_dir):
    return analyses.accelerator_value(_cat(spark, base_dir))


def ssd_effective_bandwidth(spark, base_dir):
    return analyses.ssd_effective_bandwidth(_cat(spark, base_dir))


def workload_placement(spark, base_dir):
    """The cheapest comparable instance of each cloud for every workload, at its date and over all regions."""
    return placement.place_workloads(read_table(spark, base_dir, "workloads"), _cat(spark, base_dir))


def usage_cost_by_month(spark, base_dir):
    """The monthly bill for recorded use, at the catalog price in force at each moment."""
    return usage.usage_cost_by_month(read_table(spark, base_dir, "usage_records"), _cat(spark, base_dir))


def reservation_plan(spark, base_dir, begin: date = date(2026, 1, 1), end: date = date(2027, 1, 1), share: float = 0.6):
    """How many instances of each type to reserve for a period, given how many ran at every moment of it."""
    return usage.reservation_plan(read_table(spark, base_dir, "usage_records"), begin, end, share)


def expected_price(spark, base_dir):
    """What each instance should cost by its hardware, so that cheap and dear ones stand out."""
    return prices.expected_price(_cat(spark, base_dir))


def shape_price_comparison(spark, base_dir):
    return analyses.shape_price_comparison(_cat(spark, base_dir))


def regional_price_spread(spark, base_dir):
    return analyses.regional_price_spread(_cat(spark, base_dir))


# Snapshot comparison
def diff_summary(spark, base_dir):
    return diff.diff_summary(_cat(spark, base_dir))


def diff_keys(spark, base_dir):
    return diff.diff_keys(_cat(spark, base_dir))


def diff_values(spark, base_dir):
    return diff.diff_values(_cat(spark, base_dir))


def diff_examples(spark, base_dir):
    return diff.diff_examples(_cat(spark, base_dir))


def price_change_history(spark, base_dir):
    return diff.price_change_history(_cat(spark, base_dir))


def instance_lifecycle(spark, base_dir):
    return diff.instance_lifecycle(_cat(spark, base_dir))


# Checks, publishing and export
def catalog_coverage_report(spark, base_dir):
    return checks.catalog_coverage_report(_cat(spark, base_dir))


def catalog_duplicate_keys(spark, base_dir):
    return checks.catalog_duplicate_keys(_cat(spark, base_dir))


def describe_catalog_views(spark, base_dir):
    return publish.describe_views(spark, _cat(spark, base_dir))


def ad_hoc_sql(spark, base_dir, query: str = publish.DEFAULT_SQL):
    return publish.ad_hoc_sql(spark, _cat(spark, base_dir), query)


def publish_catalog_snapshot(spark, base_dir, target: str | None = None):
    """Publish the stored catalog into ``target`` (a new folder under the checkpoint folder by default)."""
    target = target or scratch_dir(spark, "published-catalog")
    return publish.publish_catalog(_cat(spark, base_dir), target)


def export_result_csv(spark, base_dir, target: str | None = None):
    """Export scope, instance and price of the catalog as CSV and read the files back."""
    result = _cat(spark, base_dir).select("cloud", "region", "snapshot_date", "instance", "price_hour")
    target = target or scratch_dir(spark, "exported-csv")
    sinks.export_csv(result, target)
    return sinks.read_exported_csv(spark, target, result.schema)


# Landed feed pages and documentation pages
def _pages(spark, base_dir, with_copies: bool = False):
    """The landed feed pages; ``with_copies`` replaces scopes without a usable page by stored copies, if there are any."""
    landed = feeds.read_feed_pages(spark, base_dir)
    return choice.chosen_pages(landed, read_table(spark, base_dir, "source_copies")) if with_copies else landed


def source_priority(spark, base_dir, report_target: str | None = None):
    """The pages that provider builds should read. Writes a report of the source chosen for each scope."""
    landed, copies = _pages(spark, base_dir), read_table(spark, base_dir, "source_copies")
    chosen = cut_lineage(choice.best_pages(landed, copies), "chosen-pages")
    choice.source_report(landed, copies, chosen).write.mode("overwrite").parquet(
        report_target or scratch_dir(spark, "page-sources"))
    return chosen


def _docs(spark, base_dir):
    return read_table(spark, base_dir, "doc_pages")


def _written_rates(pages, override: float = 0.0):
    """The EUR rates as a table of their own: its true size, one row per snapshot date, lets Spark send it to
    the priced rows instead of shuffling these by date."""
    return cut_lineage(fx.eur_usd_rates(pages, override).coalesce(1), "eur-rates")


def eur_usd_rates(spark, base_dir, override: float = 0.0):
    return fx.eur_usd_rates(_pages(spark, base_dir), override)


def extract_html_elements(spark, base_dir):
    return html_pages.extract_html_elements(_docs(spark, base_dir))


def _write_provider(spark, rows, cloud: str, target: str | None):
    """Write one provider's catalog rows into the store at ``target``; return that provider's stored rows."""
    target = target or scratch_dir(spark, f"catalog-{cloud}")
    sinks.write_catalog(rows, target)
    return sinks.read_catalog_store(spark, target).where(F.col("cloud") == cloud)


def _report_unparsed(pages, provider: str) -> None:
    """Log how many of a provider's pages were skipped because they do not parse."""
    feed, _, array_field = feeds.FEED_LAYOUTS[provider]
    skipped = feeds.parsed_pages(pages, provider).where(F.col(f"doc.{array_field}").isNull()).count()
    if skipped:
        log.warning("%s: skipped %d landed pages that do not parse as %s", provider, skipped, feed)


# Hetzner
def hetzner_offers(spark, base_dir):
    return hetzner.hetzner_offers(_pages(spark, base_dir))


def build_hetzner_catalog(spark, base_dir, target: str | None = None, override: float = 0.0,
                          with_copies: bool = False):
    """Build Hetzner catalog rows, write them to the store and return them with their location."""
    pages = _pages(spark, base_dir, with_copies)
    _report_unparsed(pages, "hetzner")
    stored = _write_provider(spark, hetzner.hetzner_catalog(pages, _written_rates(pages, override)),
                             "hetzner", target)
    return stored.withColumnRenamed("region", "location").select(*hetzner.BUILD_COLUMNS)


# OVH
def ovh_flavors(spark, base_dir, strict: bool = False):
    """OVH flavors priced in EUR. Pages in another currency are reported; ``strict`` stops the job instead."""
    pages = _pages(spark, base_dir)
    ovh.check_currency(pages, strict)
    return ovh.ovh_flavors(pages, _written_rates(pages))


def ovh_local_storage(spark, base_dir):
    return ovh.ovh_local_storage(_pages(spark, base_dir))


def ovh_category_and_flags(spark, base_dir):
    return ovh.ovh_category_and_flags(_pages(spark, base_dir))


def ovh_currency_errors(spark, base_dir):
    return ovh.currency_errors(_pages(spark, base_dir))


def build_ovh_catalog(spark, base_dir, target: str | None = None, strict: bool = False, override: float = 0.0,
                      with_copies: bool = False):
    """Build OVH catalog rows and write them. Non-EUR catalog pages are reported; ``strict`` stops the job."""
    pages = _pages(spark, base_dir, with_copies)
    ovh.check_currency(pages, strict)
    _report_unparsed(pages, "ovh")
    return _write_provider(spark, ovh.ovh_catalog(pages, _written_rates(pages, override)), "ovh", target)


# Oracle
def oracle_rates(spark, base_dir):
    return oracle.oracle_rates(_pages(spark, base_dir))


def _oracle_inputs(spark, base_dir, shapes=None, with_copies: bool = False):
    """Shape tables, rates and scopes. Rates and scopes are joined by every shape kind, so they are
    checkpointed once (one row per part and snapshot, and per scope) instead of re-parsing the pages."""
    pages = _pages(spark, base_dir, with_copies)
    return ((shapes or shape_tables(spark)), cut_lineage(oracle.oracle_rates(pages)),
            cut_lineage(oracle.oracle_scopes(pages)))


def oracle_require_rates(spark, base_dir, shapes=None):
    """Curated shape rates missing from the landed price list (the build stops on any)."""
    return oracle.missing_rates(*_oracle_inputs(spark, base_dir, shapes))


def oracle_flex_expansion(spark, base_dir, shapes=None):
    return oracle.flex_expansion(*_oracle_inputs(spark, base_dir, shapes))


def build_oracle_catalog(spark, base_dir, shapes=None, target: str | None = None, strict: bool = True,
                         with_copies: bool = False):
    """Price the curated shapes, write them to the store and return the stored Oracle rows."""
    rows = oracle.oracle_catalog(*_oracle_inputs(spark, base_dir, shapes, with_copies), strict=strict)
    return _write_provider(spark, rows, "oracle", target)


# STACKIT
def stackit_flavors(spark, base_dir):
    return stackit.stackit_flavors(_pages(spark, base_dir))


def stackit_shared_families(spark, base_dir):
    return stackit.stackit_shared_families(_pages(spark, base_dir))


def stackit_disk_sizes(spark, base_dir):
    return stackit.stackit_disk_sizes(_docs(spark, base_dir))


def stackit_family_cpu(spark, base_dir):
    return stackit.stackit_family_cpu(_docs(spark, base_dir))


def build_stackit_catalog(spark, base_dir, target: str | None = None, override: float = 0.0,
                          with_copies: bool = False):
    pages = _pages(spark, base_dir, with_copies)
    _report_unparsed(pages, "stackit")
    rows = stackit.stackit_catalog(pages, _docs(spark, base_dir), _written_rates(pages, override))
    return _write_provider(spark, rows, "stackit", target)


# AWS
def _aws_prices(spark, base_dir):
    return aws.on_demand_prices(read_table(spark, base_dir, "price_products"),
                                read_table(spark, base_dir, "price_terms"))


def _specs(spark, base_dir):
    return read_table(spark, base_dir, "type_specs")


def aws_on_demand_prices(spark, base_dir):
    return _aws_prices(spark, base_dir)


def aws_release_years(spark, base_dir):
    return aws.release_years(_pages(spark, base_dir))


def aws_burst_baseline(spark, base_dir):
    return aws.burst_baseline(_specs(spark, base_dir))


def aws_network(spark, base_dir):
    return aws.network(_specs(spark, base_dir))


def aws_accelerators(spark, base_dir):
    return aws.accelerators(_specs(spark, base_dir))


def aws_ebs_limits(spark, base_dir):
    return aws.ebs_limits(_specs(spark, base_dir))


def aws_local_storage(spark, base_dir):
    return aws.local_storage(_specs(spark, base_dir))


def aws_memory_and_arch(spark, base_dir):
    return aws.memory_and_arch(_aws_prices(spark, base_dir), _specs(spark, base_dir))


def aws_retired_spec_fallback(spark, base_dir):
    return aws.retired_spec_fallback(_aws_prices(spark, base_dir), _specs(spark, base_dir), retired_specs(spark))


def aws_storage_iops(spark, base_dir):
    return aws.storage_iops(_docs(spark, base_dir))


def aws_reserved_savings(spark, base_dir):
    return aws.reserved_savings(read_table(spark, base_dir, "price_products"), read_table(spark, base_dir, "price_terms"))


def _aws_hardware(spark, base_dir):
    return aws.hardware_records(_aws_prices(spark, base_dir), _specs(spark, base_dir), retired_specs(spark))


def aws_hardware_coverage(spark, base_dir):
    """Per scope, how many priced types got their specs from the API, the retired types or only the price list."""
    return aws.hardware_coverage(_aws_hardware(spark, base_dir))


def build_aws_catalog(spark, base_dir, target: str | None = None, with_copies: bool = False):
    """Build AWS catalog rows and write them; where their hardware comes from goes to ``target`` with ``-aws-hardware``."""
    target = target or scratch_dir(spark, "catalog-aws")
    hardware = cut_lineage(_aws_hardware(spark, base_dir), "aws-hardware")
    aws.hardware_coverage(hardware).write.mode("overwrite").parquet(f"{target.rstrip('/')}-aws-hardware")
    rows = aws.aws_catalog(read_table(spark, base_dir, "price_products"), read_table(spark, base_dir, "price_terms"),
                           _specs(spark, base_dir), _pages(spark, base_dir, with_copies), _docs(spark, base_dir),
                           retired_specs(spark), hardware)
    return _write_provider(spark, rows, "aws", target)


# GCP
def _machine_types(spark, base_dir):
    return read_table(spark, base_dir, "machine_types")


def _billing_skus(spark, base_dir):
    return read_table(spark, base_dir, "billing_skus")


def _billing_rates(spark, base_dir):
    return read_table(spark, base_dir, "billing_rates")


def gcp_machine_types(spark, base_dir):
    return gcp.machine_types(_machine_types(spark, base_dir))


def gcp_family_category(spark, base_dir):
    return gcp.family_category(_machine_types(spark, base_dir))


def gcp_local_ssd(spark, base_dir):
    return gcp.local_ssd(_machine_types(spark, base_dir))


def gcp_unit_rates(spark, base_dir):
    return gcp.unit_rates(_billing_skus(spark, base_dir))


def gcp_instance_price(spark, base_dir):
    priced = gcp.instance_prices(gcp.instance_specs(_machine_types(spark, base_dir)), _billing_skus(spark, base_dir))
    return priced.select("region", "snapshot_date", "instance", "family", "vcpus", "ram_gib", "storage_gb",
                         "accelerators", "accelerator_model", "price_hour")


def gcp_purchase_options(spark, base_dir):
    """Price of every machine type on demand, preemptible and under one- and three-year commitments."""
    paid = gcp.purchase_options(gcp.instance_specs(_machine_types(spark, base_dir)), _billing_rates(spark, base_dir))
    return paid.select("region", "snapshot_date", F.col("instance").alias("name"), "usage_type", "price_hour", "saving")


def gcp_network_bandwidth(spark, base_dir):
    return gcp.network_bandwidth(_docs(spark, base_dir))


def gcp_tier1_fees(spark, base_dir):
    return gcp.tier1_fees(_docs(spark, base_dir))


def gcp_tier1_variants(spark, base_dir, fee_region: str | None = None):
    docs = _docs(spark, base_dir)
    elements = gcp.written_page_elements(docs, "gcp")
    priced = gcp.instance_prices(gcp.instance_specs(_machine_types(spark, base_dir)), _billing_skus(spark, base_dir))
    rows = gcp.tier1_variants(
        priced, gcp.network_bandwidth(docs, elements), gcp.tier1_fees(docs, elements), fee_region)
    return rows.select("region", "snapshot_date", "instance", "family", "vcpus", "price_hour", "net_gbitps",
                       "default_gbps")


def build_gcp_catalog(spark, base_dir, target: str | None = None, fee_region: str | None = None):
    """Build GCP catalog rows from the complete rate lists and write them. Name the region the Tier_1 fees are
    published for (``gcp.TIER1_REGION``) as ``fee_region`` to add '-tier1' rows there only."""
    rows = gcp.gcp_catalog(
        _machine_types(spark, base_dir), _billing_rates(spark, base_dir), _docs(spark, base_dir), fee_region)
    return _write_provider(spark, rows, "gcp", target)


# Azure
def _vm_skus(spark, base_dir):
    return read_table(spark, base_dir, "vm_skus")


def azure_vm_specs(spark, base_dir):
    return azure.vm_specs(_vm_skus(spark, base_dir))


def azure_family_category(spark, base_dir):
    return azure.family_category(_vm_skus(spark, base_dir))


def azure_local_storage(spark, base_dir):
    return azure.local_storage(_vm_skus(spark, base_dir))


def azure_currency(spark, base_dir, as_of: str | None = None):
    return azure.currency(_vm_skus(spark, base_dir), as_of)


def azure_cheapest_prices(spark, base_dir):
    return azure.cheapest_prices(read_table(spark, base_dir, "retail_meters"))


def azure_accelerators(spark, base_dir):
    return azure.accelerators(_vm_skus(spark, base_dir))


def azure_network_bandwidth(spark, base_dir):
    return azure.network_bandwidth(_docs(spark, base_dir))


def build_azure_catalog(spark, base_dir, target: str | None = None):
    rows = azure.azure_catalog(_vm_skus(spark, base_dir), read_table(spark, base_dir, "retail_meters"),
                               _docs(spark, base_dir))
    return _write_provider(spark, rows, "azure", target)


# Feed page checks and streaming ingest
def validate_feed_pages(spark, base_dir, quarantine_target: str | None = None):
    """Status per landed page; pages other than ok are written to a quarantine table."""
    from .sources.validation import quarantine, validate_pages

    pages = _pages(spark, base_dir)
    # One row per page, written once: the quarantine and the returned report both read it.
    statuses = cut_lineage(validate_pages(pages), "page-statuses")
    quarantine(pages, statuses, quarantine_target or scratch_dir(spark, "quarantined-pages"))
    return statuses


def price_list_ingest(spark, base_dir, target: str | None = None):
    """Flat prices of downloaded price list files; tables of files, products and prices are written to ``target``."""
    return price_list_lines.ingest_price_lists(
        read_table(spark, base_dir, "price_list_lines"), target or scratch_dir(spark, "price-lists"))


def landed_page_ingest(spark, base_dir, target: str | None = None, checkpoint: str | None = None):
    """Stream the landed feed pages into a current-version table per URL and return that table.

    The pages are read as a file stream of the ``feed_pages`` files in
    ``base_dir``; the run processes everything available and stops. Running it
    again with the same ``target`` and ``checkpoint`` resumes where the last
    run ended.
    """
    from .streaming.ingest import read_current, start_ingest

    target = target or scratch_dir(spark, "page-versions")
    checkpoint = checkpoint or scratch_dir(spark, "page-versions-checkpoint")
    schema = _pages(spark, base_dir).schema
    # as a pattern, the path may be one file or a folder of part files
    query = start_ingest(spark, table_path(base_dir, "feed_pages")[:-1] + "[t]", target, checkpoint, schema)
    query.awaitTermination()
    return read_current(spark, target)


# All providers
def build_catalog(spark, base_dir, target: str | None = None, oracle_shapes=None, strict: bool = True,
                  with_oracle: bool = True, with_copies: bool = False):
    """Build all providers into one catalog store, check its keys and publish the named views over it.

    The coverage report of the store is written beside it, to ``target`` with ``-coverage`` added. Without
    ``with_oracle``, Oracle's rows are left as they are: for price lists that lack its part numbers. ``with_copies``
    falls back to stored copies of pages where no landed one is usable.

    Each provider's build replaces only its own scopes in ``target``, so the
    providers can also be rebuilt one at a time. Returns the whole store.
    """
    target = target or scratch_dir(spark, "catalog")
    build_aws_catalog(spark, base_dir, target, with_copies)
    build_gcp_catalog(spark, base_dir, target)
    build_azure_catalog(spark, base_dir, target)
    build_stackit_catalog(spark, base_dir, target, with_copies=with_copies)
    build_ovh_catalog(spark, base_dir, target, strict=False, with_copies=with_copies)
    build_hetzner_catalog(spark, base_dir, target, with_copies=with_copies)
    if with_oracle:
        build_oracle_catalog(spark, base_dir, shapes=oracle_shapes, target=target, strict=strict, with_copies=with_copies)
    stored = sinks.read_catalog_store(spark, target)
    checks.require_consistent_keys(stored)
    publish.store_coverage(stored, target)
    publish.register_views(stored)
    return stored


def refresh_catalog(spark, base_dir, target: str, now: datetime | None = None, oracle_shapes=None, with_oracle: bool = True):
    """Build again what the pages landed since the last refresh changed, and return the changed scopes.

    Covers the providers whose pages are landed price lists. ``target`` with ``-inputs`` remembers what each scope was
    built from. It is written last: after a stop the same scopes are built once more, with the same result.
    """
    now = now or datetime.now(timezone.utc)
    pages = _pages(spark, base_dir)
    inputs = cut_lineage(refresh.current_inputs(pages, now), "scope-inputs")
    store = f"{target.rstrip('/')}-inputs"
    changed = cut_lineage(refresh.changed_scopes(inputs, sinks.read_latest_version(spark, store)), "changed-scopes")
    providers = {r.provider for r in changed.select("provider").distinct().collect()}
    if providers:
        pages = cut_lineage(refresh.pages_to_build(pages, changed, now), "pages-to-build")
        rates = _written_rates(pages)
        builds = {
            "stackit": lambda: stackit.stackit_catalog(pages, _docs(spark, base_dir), rates),
            "ovh": lambda: ovh.ovh_catalog(pages, rates),
            "hetzner": lambda: hetzner.hetzner_catalog(pages, rates),
            "oracle": lambda: oracle.oracle_catalog(
                oracle_shapes or shape_tables(spark), cut_lineage(oracle.oracle_rates(pages)), cut_lineage(oracle.oracle_scopes(pages))),
        }
        for provider in sorted(providers - (set() if with_oracle else {"oracle"})):
            sinks.write_catalog(builds[provider](), target)
        sinks.write_version(inputs, store)
    return changed.drop("input")


def incremental_catalog_build(spark, base_dir, target: str | None = None):
    """Which scopes each monthly build had to build since the first page landed; the catalog is then brought up to date.

    Oracle's rows are left out of the catalog here: its landed price lists must have all curated part numbers.
    """
    refresh_catalog(spark, base_dir, target or scratch_dir(spark, "refreshed-catalog"), with_oracle=False)
    return refresh.monthly_builds(_pages(spark, base_dir))
