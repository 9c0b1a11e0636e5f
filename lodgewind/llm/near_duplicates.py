"""Near-duplicate document detection using LSH banding of HyperMinHash sketches.

Documents whose sketches match in a band share a bucket. A bucket may hold a large part of the
corpus, so its pairs are never enumerated. Its members are compared with two pivots, which finds
nearly all edges, and the bucket is resolved if the remaining members are then connected. Documents
in unresolved buckets are matched exactly: they are re-bucketed by their rarest shingles and
compared with successive pivots. A pair is skipped only if already connected or proven dissimilar.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    row_number,
    struct,
)

from lodgewind.llm.corpus import text_key, sanitized_text
from lodgewind.llm.hyperminhash import BUCKETS, band_hashes, may_reach_threshold, sketch
from lodgewind.operators.components import connected_components
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import top_k
from lodgewind.runtime import store, materialise_with_count

# Maximum acceptable probability that two documents exactly at the threshold share no band.
MAX_MISS_RATE = 2e-6
# Skip verification for pairs estimated at more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.0
# Pivots per bucket in the first pass, which finds nearly all edges, and in later passes. The
# latter is the largest top-k limit that Spark applies both before and after the shuffle.
FIRST_PIVOTS, LATER_PIVOTS = 2, 1000


def choose_band_size(threshold: float) -> int:
    """Return the largest band size within `MAX_MISS_RATE`, to minimise false positives."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        w for w in widths if (1 - threshold**w) ** (BUCKETS // w) <= MAX_MISS_RATE
    ]
    return max(valid_widths, default=1)


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: float
) -> Column:
    """Check whether Jaccard similarity meets `threshold`, using integers to avoid rounding."""
    ratio = Fraction(threshold).limit_denominator()
    return (
        overlap.cast("bigint") * ratio.denominator
        >= (size_a + size_b - overlap) * ratio.numerator
    )


def _find_candidate_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `node` and LSH `bucket`, excluding singleton buckets."""
    bands = band_hashes(col("registers"), choose_band_size(threshold))
    entries = sketches.select("node", "size", explode(bands).alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return lookup(entries, shared_buckets, ["bucket"], "inner")


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `registers` and `shingles` for only the nodes that will be compared."""
    return (
        texts.join(nodes, "node", "semi")
        .distinct()
        .withColumn("set", sketch(col("text"), shingle_words, with_shingles=True))
        .select("node", "set.size", "set.registers", "set.shingles")
    )


def _join_sets_to_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, column: str
) -> DataFrame:
    for side in "ab":
        side_sets = shingle_sets.select("node", "size", column).toDF(
            side, f"size_{side}", f"{column}_{side}"
        )
        pairs = lookup(pairs, side_sets, [side], "inner")
    return pairs


def _find_verified_edges(
    members: DataFrame, pivots: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`a`, `b`) between pivots and bucket members that meet the Jaccard threshold."""
    pivots = pivots.select(
        "bucket", struct("node", "size", "shared", "component").alias("pivot")
    )
    max_overlap = least("shared", "pivot.shared")
    candidates = (
        lookup(members, pivots, ["bucket"], "inner")
        .filter("component != pivot.component")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, col("size"), col("pivot.size"), threshold
            )
        )
        .selectExpr("least(node, pivot.node) AS a", "greatest(node, pivot.node) AS b")
        .distinct()
    )
    likely_pairs = _join_sets_to_pairs(candidates, shingle_sets, "registers").filter(
        may_reach_threshold(
            threshold, ESTIMATE_MARGIN, "registers_a", "registers_b", "size_a", "size_b"
        )
    )
    overlap = F.size(array_intersect("shingles_a", "shingles_b"))
    return (
        _join_sets_to_pairs(likely_pairs.select("a", "b"), shingle_sets, "shingles")
        .filter(
            _meets_jaccard_threshold(overlap, col("size_a"), col("size_b"), threshold)
        )
        .select("a", "b")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple components, adding `crowd` and `least_size`."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open"),
        count("*").alias("crowd"),
        F.min("size").alias("least_size"),
    )
    return lookup(members, buckets.filter("open").drop("open"), ["bucket"], "inner")


def _build_prefix_filter_buckets(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Re-bucket documents so that every pair that could still match shares a bucket.

    This is prefix filtering (Xiao, Wang, Lin and Yu, 2008). With shingles ordered from rare to
    common, the overlap of two documents is at most their first shared shingle plus all later ones;
    `shared` holds this upper bound. A shingle forms a bucket only if the bound meets the threshold,
    so documents that share a long passage but otherwise differ are never compared.
    """
    node_columns = ["node", "size", "component", "centrality"]
    shingles = shingle_sets.join(
        members.select(node_columns).distinct(), ["node", "size"]
    ).select(*node_columns, explode("shingles").alias("bucket"))
    cross_component_shingles = (
        shingles.groupBy("bucket")
        .agg(
            (F.min("component") < F.max("component")).alias("open"),
            count("*").alias("crowd"),
        )
        .filter("open")
    )
    frequency_window = Window.partitionBy("node", "size").orderBy(
        desc("crowd"), "bucket"
    )
    max_overlap, size = col("shared"), col("size")
    prefixes = (
        lookup(shingles, cross_component_shingles, ["bucket"], "inner")
        .select(
            *node_columns, "bucket", row_number().over(frequency_window).alias("shared")
        )
        .filter(_meets_jaccard_threshold(max_overlap, size, max_overlap, threshold))
    )
    unresolved = _filter_unresolved_buckets(store(prefixes, "prefixes"))
    return unresolved.filter(
        _meets_jaccard_threshold(max_overlap, size, col("least_size"), threshold)
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a near-duplicate."""
    # Band only the first document per shingle set; connect the others to it directly.
    first_nodes = sketches.groupBy("set_key").agg(F.min("node").alias("a"))
    duplicates = lookup(sketches, first_nodes, ["set_key"], "inner").filter("a != node")
    edges = store(duplicates.selectExpr("a", "node AS b"), "copies")
    representatives = top_k(sketches, ["set_key"], ["node"], 1)

    members = store(
        _find_candidate_buckets(representatives, threshold), "shared-buckets"
    )
    # The best pivot is the document similar to the most others, such as a cluster's original.
    nodes, row_count = materialise_with_count(
        members.groupBy("node").agg(F.sum("crowd").alias("centrality")),
        "banded-documents",
    )
    if not row_count:
        return connected_components(edges)
    shingle_sets = store(
        _compute_shingle_sets(texts, nodes, shingle_words), "shingle-sets"
    )
    members = members.join(nodes, "node").selectExpr(
        "*", "node AS component", "size AS shared"
    )
    members = store(members, "members")

    pivot_order = desc("centrality")
    max_pivots = FIRST_PIVOTS
    components = None
    while row_count:
        pivots = store(
            top_k(members, ["bucket"], [pivot_order, "node"], max_pivots), "pivots"
        )
        new_edges, new_edge_count = materialise_with_count(
            _find_verified_edges(members, pivots, shingle_sets, threshold), "links"
        )
        if components_changed := new_edge_count or components is None:
            edges = edges.union(new_edges)
            components = store(connected_components(edges), "components")
        large_bucket_members = members.filter(col("crowd") > max_pivots + 1).drop(
            "crowd", "least_size"
        )
        if large_bucket_members.isEmpty():
            break
        remaining = large_bucket_members.join(pivots, ["bucket", "node"], "anti")
        if components_changed:
            remaining = remaining.drop("component").join(components, "node", "left")
            remaining = remaining.withColumn("component", coalesce("component", "node"))
        members, row_count = materialise_with_count(
            _filter_unresolved_buckets(store(remaining, "members")), "open-buckets"
        )
        if row_count and max_pivots == FIRST_PIVOTS:
            members, row_count = materialise_with_count(
                _build_prefix_filter_buckets(members, shingle_sets, threshold),
                "members",
            )
        # Unresolved buckets now mostly hold one large cluster and a few outliers; pivot on outliers.
        pivot_order = asc("centrality")
        max_pivots = LATER_PIVOTS
    return components


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    Each document is a set of shingles of `shingle_words` consecutive words, ASCII-lowercased and
    split on ASCII whitespace; a shorter text is a single shingle. Documents are connected if the
    Jaccard similarity of their full sets is at least `threshold`. `component_id` is the smallest
    `doc_id` in the connected component, and that document is marked as `kept`.

    Null and blank texts have an empty set and match nothing. Rows with the same id are treated as
    one document and share its component. Rows with a null id have no component and are kept. Other
    columns are ignored. Texts are never truncated, and empty input returns an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("node"), sanitized_text().alias("text")
    )
    sketches = texts.withColumn("set", sketch(col("text"), shingle_words))
    sketches = store(sketches.select("node", "set.*"), "sketches")
    valid_sketches = sketches.filter("size > 0 AND node IS NOT NULL")
    return (
        lookup(
            sketches,
            _find_duplicate_components(texts, valid_sketches, threshold, shingle_words),
            ["node"],
        )
        .selectExpr(
            "node AS doc_id",
            "size AS n_shingles",
            "nvl(component, node) AS component_id",
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of `docs` kept by `group_near_duplicates`, deduplicated by id and text."""
    groups = group_near_duplicates(docs, threshold, shingle_words)
    duplicates = store(groups.filter("NOT kept").select("doc_id"), "duplicates")
    rows = docs.select("doc_id", text_key(), struct("*").alias("row"))
    retained_rows = rows.join(duplicates, "doc_id", "anti")
    return top_k(retained_rows, ["doc_id", "text_key"], ["doc_id"], 1).select("row.*")
