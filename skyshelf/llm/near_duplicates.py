"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its runs of five words. One hash of each run gives both the bin it falls into
and its value there; a bin keeps its lowest value, and an empty bin borrows from a filled one chosen by
hash (optimal densification). Documents that agree in a band of bins share a bucket. Each member of a
bucket is linked to the bucket's centres only, so candidate links grow with the members and not with
their pairs. A candidate becomes a link when the full sets of both texts are similar enough. Documents in
buckets whose members are still in several groups then are compared with all that can be near them, found by
their rarest runs, or by their common ones if they have hardly any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .documents import read_documents, text_key
from .words import mix, slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 26, 5
BINS = BANDS * BAND_BINS
#: A run in more sets than this is common.
COMMON = 50
#: Sets, and runs of them, that are compared at once.
BLOCK, COLUMNS = 1000, 4096


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of five words, A-Z taken as a-z, and where each text's begin.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    words, begin = word_hashes(texts, fold_case=True)
    counts = np.diff(begin)
    runs = np.maximum(counts - SHINGLE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(text)) + np.repeat(begin[:-1] - np.cumsum(runs) + runs, runs)
    hashes = window_hashes(words, SHINGLE_WORDS)[first]
    short = np.flatnonzero((counts > 0) & (runs == 0))
    if len(short):
        whole = [window_hashes(words[begin[k] : begin[k + 1]], int(counts[k]))[0] + np.uint64(counts[k]) for k in short]
        hashes, text = np.append(hashes, np.array(whole, np.uint64)), np.append(text, short)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def band_keys(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A key per band for each set of hashes; sets must not be empty."""
    sets = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    lowest = np.full((len(begin) - 1) * BINS, np.iinfo(np.uint64).max, np.uint64)
    # hashes are sorted within a set, so the first of each bin is its lowest
    cell = sets * BINS + bins.astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    lowest[cell[first]] = hashes[first]
    lowest = lowest.reshape(-1, BINS)
    filled = np.zeros(lowest.shape, bool)
    filled.reshape(-1)[cell[first]] = True
    row, bin_ = np.nonzero(~filled)
    attempt = np.uint64(0)
    while len(row):
        attempt += np.uint64(1)
        source = (mix(bin_.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + attempt) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        lowest[row[found], bin_[found]] = lowest[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lowest), 1))
    for k in range(BAND_BINS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + lowest[:, k::BAND_BINS])
    return keys


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, _text, n_shingles`` and the array ``bands`` of each document; no bands without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, begin = shingles(batch.column("text"))
            sizes = np.diff(begin)
            some = np.flatnonzero(sizes)
            keys = band_keys(hashes, np.append(begin[some], begin[-1])).astype(np.int64)
            ends = np.cumsum(np.append(0, np.where(sizes > 0, BANDS, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_text"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))],
                ["doc_id", "_text", "n_shingles", "bands"],
            )

    rows = docs.select("doc_id", "text", text_key().alias("_text"))
    return rows.mapInArrow(run, "doc_id long, _text long, n_shingles long, bands array<long>")


def shared_buckets(members: DataFrame) -> DataFrame:
    """``node, sketch, bucket, size`` of the buckets that more than one row is in; ``sketch`` tells rows of a node apart."""
    rows = members.select("node", F.hash("bands").alias("sketch"), F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return cut_lineage(rows.join(sizes, "bucket"), "shared-buckets")


def candidate_links(shared: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of each member of a bucket to the bucket's two centres.

    One centre is the member that shares buckets with the most others: copies may be near their original
    and not near each other. The other is the member of lowest rank in an order that holds for all buckets.
    """
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    most = F.max(F.struct("company", F.xxhash64("node").alias("rank"), "node"))
    lowest = F.min(F.struct(F.xxhash64("node", F.lit(2)).alias("rank"), "node"))
    centres = shared.join(company, "node").groupBy("bucket").agg(most.alias("most"), lowest.alias("lowest"))
    centres = centres.select("bucket", F.array("most.node", "lowest.node").alias("centres"))
    return _links(shared.join(centres, "bucket").select("node", F.explode("centres").alias("centre")), "node", "centre")


def _links(pairs: DataFrame, one: str, two: str) -> DataFrame:
    return pairs.where(F.col(one) != F.col(two)).select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def open_sets(shared: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, node, component, size, runs`` of the texts in buckets that hold several groups; of equal texts in a group, one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, begin = shingles(batch.column("text"))
            runs = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("component"), pa.array(np.diff(begin)), runs], ["node", "component", "size", "runs"]
            )

    rows = shared.join(groups, "node").select("node", "component", "bucket")
    several = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    nodes = rows.join(several.where("low <> high"), "bucket").select("node", "component").distinct()
    texts = docs.select(F.col("doc_id").alias("node"), "text", text_key().alias("_text")).join(nodes, "node")
    sets = texts.dropDuplicates(["component", "_text"]).select("node", "component", "text")
    sets = sets.mapInArrow(run, "node long, component long, size long, runs array<long>").where("size > 0")
    return cut_lineage(sets.withColumn("id", F.monotonically_increasing_id()), "open-sets")


def ordered_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with its runs that other groups have too: ``first`` to look for partners by, and the ``common`` ones.

    Runs are ordered from rare to frequent. Two sets that are alike share one of the first ``prefix`` runs of each.
    Common runs, in more than ``COMMON`` sets, are left out of ``first``; ``rest`` counts the runs behind it.
    """
    runs = sets.select("id", "component", F.explode("runs").alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    counts = counts.where("low <> high").select("run", "n")
    listed = runs.join(counts, "run").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("listed"))
    out = sets.drop("runs").join(listed, "id").withColumns({
        "rare": F.filter("listed", lambda x: x["n"] <= COMMON)["run"],
        "common": F.array_sort(F.filter("listed", lambda x: x["n"] > COMMON)["run"]),
        "prefix": F.expr(f"size - (size * {percent} + 99) div 100 + 1"),
        "alone": F.col("size") - F.size("listed"),
    })
    return cut_lineage(out.select(
        "id", "node", "component", "size", "common", "prefix",
        F.slice("rare", F.lit(1), F.greatest(F.col("prefix") - F.col("alone"), F.lit(0)).cast("int")).alias("first"),
        (F.col("size") - F.least("prefix", F.col("alone") + F.size("rare"))).alias("rest"),
    ), "ordered-sets")


def links_by_rare_runs(sets: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between groups of all sets that are alike and share a run that is not common."""
    heads = ordered.select("id", "component", "size", "rest", F.explode("first").alias("run"))
    a, b = (heads.select("run", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "size", "rest"))) for side in "ab")
    sizes = f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    pairs = a.join(b, "run").where(f"id_a < id_b and component_a <> component_b and {sizes}")
    pairs = pairs.groupBy("id_a", "id_b").agg(
        F.count("*").alias("n"), F.first(F.expr("size_a + size_b")).alias("sizes"), F.first(F.greatest("rest_a", "rest_b")).alias("rest")
    )
    # the set whose first runs end earlier has all it shares up to there in n, and at most its rest behind
    pairs = pairs.where(f"(n + rest) * {100 + percent} >= {percent} * sizes").select("id_a", "id_b", "sizes")
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(f"{c}_{side}") for c in ("id", "node", "runs"))), f"id_{side}")
    alike = pairs.where(F.size(F.array_intersect("runs_a", "runs_b")) * (100 + percent) >= percent * F.col("sizes"))
    return _links(alike, "node_a", "node_b")


def shared_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many numbers each set of ``one`` shares with each of ``two``."""
    flat = [np.concatenate(x) for x in (one, two)]
    owner = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (one, two)]
    both = np.intersect1d(*flat)
    out = np.zeros((len(one), len(two)), np.float32)
    place = [np.searchsorted(both, x) for x in flat]
    known = [np.isin(x, both) for x in flat]
    for at in range(0, len(both), COLUMNS):
        sides = []
        for k, sets in enumerate((one, two)):
            here = known[k] & (place[k] >= at) & (place[k] < at + COLUMNS)
            side = np.zeros((len(sets), min(COLUMNS, len(both) - at)), np.float32)
            side[owner[k][here], place[k][here] - at] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def links_by_common_runs(ordered: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all sets that are alike by their common runs alone.

    Sets with the same common runs are a family, led by the one with the fewest other runs: what is like any member
    is like the leader. So families are compared, all with all in blocks, and not their members. A member is
    linked to the leader that leaves most room for other runs; its own leader is linked to that one too.
    """

    def run(cell: pa.Table) -> pa.Table:
        family, node, component, extra, block = (cell.column(c).to_numpy() for c in ("family", "node", "component", "extra", "block"))
        runs = [np.array(x, np.int64) for x in cell.column("common").to_pylist()]
        size = np.array([len(x) for x in runs])
        one, two = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        if cell.column("low")[0] != cell.column("high")[0] and block.min() == block.max():
            one = two = one[:0]
        found = [np.zeros((3, 0), np.int64)]
        if len(one):
            n = shared_counts([runs[k] for k in one], [runs[k] for k in two])
            for x, y, n_xy in [(one, two, n), (two, one, n.T)][: 1 + (block.min() < block.max())]:
                room = n_xy * (100 + percent) // percent - size[x][:, None] - (size + extra)[y]
                keep = component[x][:, None] != component[y]
                keep[np.arange(len(x)), room.argmax(1)] = True
                a, b = np.nonzero(keep & (room >= extra[x][:, None]))
                found.append(np.stack([family[x[a]], node[y[b]], room[a, b]]))
        return pa.table(dict(zip(("family", "partner", "room"), np.concatenate(found, 1))))

    members = ordered.where(f"size - size(common) < prefix").select(
        "id", "node", "component", "common", (F.col("size") - F.size("common")).alias("extra")
    )
    leaders = members.groupBy("common").agg(F.min(F.struct("extra", "id", "node", "component")).alias("leader"))
    leaders = cut_lineage(leaders.select("common", F.col("leader.id").alias("family"), "leader.node", "leader.component", "leader.extra"), "leaders")
    blocks = leaders.count() // BLOCK + 1
    cells = leaders.withColumn("block", F.pmod(F.xxhash64("family"), F.lit(blocks)))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    near = cut_lineage(cells.groupBy("low", "high").applyInArrow(run, "family long, partner long, room long"), "near-leaders")
    best = near.groupBy("family").agg(F.max(F.struct("room", "partner")).alias("best"))
    members = members.join(leaders.select("common", "family"), "common").join(best, "family").where("extra <= best.room")
    led = near.join(leaders.select("family", "node"), "family").select("node", "partner")
    return _links(led.union(members.select("node", "best.partner")), "node", "partner")


def confirmed_links(candidates: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Candidates ``(a, b)`` whose sets share at least ``percent`` hundredths of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text_a")):
            keep = []
            (one, at), (two, to) = shingles(batch.column("text_a")), shingles(batch.column("text_b"))
            for k in range(batch.num_rows):
                a, b = one[at[k] : at[k + 1]], two[to[k] : to[k + 1]]
                small, large = sorted((len(a), len(b)))
                common = len(np.intersect1d(a, b, assume_unique=True)) if 100 * small >= percent * large else 0
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = candidates
    for side in ("a", "b"):
        both = both.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, _text, n_shingles, component_id, kept`` for every row.

    Documents are linked when ``100 * common >= percent * union`` of their sets. ``component_id`` is the
    smallest ``doc_id`` reachable by links. Rows that share a ``doc_id`` are one node of the graph. Rows
    without an id or without words are linked with nothing; without an id, ``component_id`` is NULL and the
    row is kept.
    """
    sketched = cut_lineage(sketches(docs), "sketches")
    members = sketched.where("doc_id is not null and n_shingles > 0").select(F.col("doc_id").alias("node"), "bands")
    shared, texts = shared_buckets(members), docs.select(F.col("doc_id").alias("node"), "text")
    found = connected_components(confirmed_links(candidate_links(shared), texts, percent))
    groups = shared.select("node").distinct().join(found, "node", "left")
    groups = cut_lineage(groups.select("node", F.coalesce("component", "node").alias("component")), "groups")
    sets = open_sets(shared, groups, docs)
    ordered = ordered_sets(sets, percent)
    links = links_by_rare_runs(sets, ordered, percent).union(links_by_common_runs(ordered, percent))
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end)
    joined = connected_components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
    groups = groups.join(joined, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    return sketched.join(groups, "doc_id", "left").select(
        "doc_id", "_text", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents; the smallest id of each group is kept."""
    return near_duplicate_groups(read_documents(spark, base_dir)).drop("_text")
