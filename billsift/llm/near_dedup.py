"""Near-duplicate detection using MinHash candidates verified against their full shingle sets.

Documents with identical sets are collapsed into one node. An LSH forest generates candidate pairs,
the best are verified first, and pairs that are already connected are skipped, so the number of
comparisons is roughly linear in component size. In an oversized bucket the forest pairs only close
neighbours. If such a bucket still spans several components afterwards, an exact prefix filter finds
the remaining edges, so no recall is lost. That step is cheap unless very many documents have pairwise
similarity just below the threshold, in which case it is quadratic in their number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from billsift.llm.corpus import KEY_COLUMNS, with_document_key
from billsift.llm.lsh_forest import (
    ForestConfig,
    find_candidate_pairs,
    find_shared_roots,
)
from billsift.llm.shingles import compute_shingle_sets, compute_signatures
from billsift.operators.components import connected_components, label_components
from billsift.operators.skew import Lookup, lookup_join
from billsift.operators.staging import stage, stage_and_measure

# Columns holding a 1024-bit bitmap of the shingles that a set shares with other components.
_BITMAP_COLUMNS = tuple(f"bits_{i}" for i in range(16))
_EDGES_PER_TASK = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine whether two documents are near-duplicates."""

    shingle_words: int = 5
    min_percent: int = 75
    """Minimum Jaccard similarity of the shingle sets, as a percentage."""
    forest: ForestConfig = ForestConfig()

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        percent = lit(self.min_percent).cast("long")
        return overlap * (100 + percent) >= size_sum * percent


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its smallest id, and that document is kept; a null id
    is kept only if its component has no other id. Words are split on ASCII whitespace, and ASCII
    case is ignored. A text shorter than one shingle counts as a single shingle. A text without words
    matches nothing. Duplicate input rows get the same result.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return _assign_components(with_document_key(docs), config).select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per component (the smallest id), plus all rows without words."""
    texts = with_document_key(docs)
    # Most rows are kept and occur only once, so they stay out of this lookup and skip dropDuplicates.
    duplicate_keys = Lookup(
        _assign_components(texts, config)
        .where(col("n_shingles") > 0)
        .groupBy(*KEY_COLUMNS, "is_leader")
        .count()
        .where(~col("is_leader") | (col("count") > 1)),
        KEY_COLUMNS,
    )
    representative_copies = lookup_join(
        texts, duplicate_keys.table.where("is_leader"), KEY_COLUMNS, "left_semi"
    )
    return (
        duplicate_keys.join(texts, "left_anti")
        .union(representative_copies.dropDuplicates(KEY_COLUMNS))
        .select("row.*")
    )


def _assign_components(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` and representative flag ``is_leader``."""
    sketches = stage(
        compute_signatures(texts, config.shingle_words, config.forest.hashes)
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *KEY_COLUMNS)
    nodes = stage(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("document"), first("signature").alias("signature"))
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_component_roots(texts, nodes, config)
    labelled = label_components(nodes.drop("signature"), "node", roots, "group")
    representatives = labelled.groupBy("group").agg(F.min("document").alias("leader"))
    assignments = lookup_join(labelled, representatives, ["group"]).select(
        "fingerprint", "leader"
    )
    representative = coalesce("leader", sort_key)
    return lookup_join(
        sketches.drop("signature"), assignments, ["fingerprint"], "left"
    ).select(
        *KEY_COLUMNS,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_leader"),
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` that has a near-duplicate to the ``root`` of its connected component."""
    forest = config.forest
    signatures = nodes.select("node", "signature")
    bucket_members = find_shared_roots(signatures, forest)
    oversized_buckets = bucket_members.where(col("size") > forest.region_size).select(
        "root", "node"
    )
    candidates = stage(
        find_candidate_pairs(
            bucket_members, signatures, forest, config.min_percent / 100
        )
    )

    candidate_nodes = candidates.select(explode(array("left", "right")).alias("node"))
    candidate_nodes = candidate_nodes.union(oversized_buckets.select("node")).distinct()
    doc_keys = nodes.join(candidate_nodes, "node").select(
        "node", *(f"document.{key}" for key in KEY_COLUMNS)
    )
    shingle_sets = compute_shingle_sets(
        lookup_join(texts, doc_keys, KEY_COLUMNS), config.shingle_words
    )
    graph = _ComponentGraph(stage(shingle_sets.dropDuplicates(["node"])), config)

    graph.confirm(
        _best_pair_per_key(candidates, "left")
        .union(_best_pair_per_key(candidates, "right"))
        .distinct()
    )
    candidates = stage(graph.between_groups(candidates))
    graph.confirm(_best_pair_per_key(candidates, "lesser_group", "greater_group"))
    small_bucket_pairs = graph.between_groups(candidates.where(~col("crowded"))).select(
        "left", "right"
    )
    graph.confirm(
        small_bucket_pairs.union(
            _find_oversized_bucket_pairs(oversized_buckets, graph, config)
        ).distinct()
    )
    return graph.roots


class _ComponentGraph:
    """Connected components of the edges verified so far."""

    def __init__(self, shingle_sets: DataFrame, config: SimilarityConfig):
        self.sets = shingle_sets
        self._similarity = config
        self._link_count = 0
        self.roots = shingle_sets.limit(0).select("node", col("node").alias("root"))

    def confirm(self, pairs: DataFrame) -> None:
        """Verify pairs by exact Jaccard similarity and merge the components of those that match."""
        for side in ("left", "right"):
            pairs = pairs.join(self.sets.toDF(side, f"{side}_set"), side)
        overlap = F.size(array_intersect("left_set", "right_set"))
        is_similar = self._similarity.is_reached(
            overlap, F.size("left_set") + F.size("right_set")
        )
        edges, metrics = stage_and_measure(
            pairs.where(is_similar).select("left", "right")
        )
        if metrics["rows"]:
            # Merging more edges locally in each task reduces the iterations needed to converge.
            self._link_count += metrics["rows"]
            num_partitions = self._link_count // _EDGES_PER_TASK + 1
            self.roots = connected_components(
                edges.union(self.roots).coalesce(num_partitions)
            )

    def with_group(
        self, df: DataFrame, node_col: str = "node", group_col: str = "group"
    ) -> DataFrame:
        """Add a column with the component id of each row's node."""
        return label_components(df, node_col, self.roots, group_col)

    def between_groups(self, pairs: DataFrame) -> DataFrame:
        """Return the cross-component pairs, with their ``lesser_group`` and ``greater_group``."""
        labelled = self.with_group(
            self.with_group(pairs, "left", "one"), "right", "other"
        )
        return (
            labelled.where(col("one") != col("other"))
            .withColumn("lesser_group", least("one", "other"))
            .withColumn("greater_group", greatest("one", "other"))
            .drop("one", "other")
        )


def _best_pair_per_key(pairs: DataFrame, *keys: str) -> DataFrame:
    """Return the pair with the most matching signature hashes for each key."""
    best = pairs.groupBy(*keys).agg(
        F.max(struct("agreement", "left", "right")).alias("pair")
    )
    return best.select("pair.left", "pair.right")


def _find_oversized_bucket_pairs(
    oversized_buckets: DataFrame, graph: _ComponentGraph, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs covering every cross-component edge within an oversized bucket.

    Two upper bounds on overlap prune the candidates. Positional filter: with shingles sorted rarest
    first, overlap cannot exceed either set's suffix length from the first shared shingle. Bitmap
    filter: each bit set in only one bitmap implies a shingle missing from the other set. Both are
    checked per component before joining to its members, so nodes in one component are never paired.
    """
    prefixes = stage(
        _prefix_shingles(_find_mixed_bucket_nodes(oversized_buckets, graph), config)
    )
    index_prefixes = prefixes.where(config.is_reached(col("rest"), 2 * col("size")))
    component_bounds = index_prefixes.groupBy("shingle", "group").agg(
        F.min("size").alias("size"),
        F.max("rest").alias("rest"),
        *(bit_or(c).alias(c) for c in _BITMAP_COLUMNS),
    )

    def add_other_prefix(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {c: f"other_{c}" for c in df.columns if c != "shingle"}
        )

    min_missing = sum(
        bit_count(col(c).bitwiseAND(bitwise_not(f"other_{c}"))) for c in _BITMAP_COLUMNS
    )
    max_overlap = least("rest", "other_rest", col("shared") - min_missing)
    size = col("size")
    other_size = col("other_size")
    is_candidate = (other_size <= size) & config.is_reached(
        max_overlap, size + other_size
    )
    return (
        prefixes.join(add_other_prefix(component_bounds), "shingle")
        .where((col("group") != col("other_group")) & is_candidate)
        .select(*prefixes.columns, "other_group")
        .join(add_other_prefix(index_prefixes), ["shingle", "other_group"])
        .where(is_candidate)
        .select(least("node", "other_node"), greatest("node", "other_node"))
    )


def _find_mixed_bucket_nodes(
    oversized_buckets: DataFrame, graph: _ComponentGraph
) -> DataFrame:
    """Return ``group`` and ``shingles`` for nodes in oversized buckets spanning multiple components."""
    labelled = graph.with_group(oversized_buckets)
    mixed_buckets = (
        labelled.groupBy("root")
        .agg(_has_multiple_values("group").alias("mixed"))
        .where("mixed")
    )
    nodes = (
        lookup_join(labelled, mixed_buckets, ["root"], "left_semi")
        .select("node", "group")
        .distinct()
    )
    return nodes.join(graph.sets, "node")


def _prefix_shingles(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the shingles that could be a set's first match with a similar set in another component.

    ``rest`` is the suffix length, including the current shingle. Shingles unique to one component
    sort first; ``shared`` counts the set's other shingles.
    """
    shingles = shingle_sets.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n"), _has_multiple_values("group").alias("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_index = shiftrightunsigned("shingle", 54).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = {
        name: bit_or(when(shiftright(bit_index, 6) == i, bit_mask).otherwise(0)).over(
            full_window
        )
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    counts = {
        "rest": row_number().over(frequency_window),
        "shared": count("*").over(full_window),
    }
    return (
        Lookup(shingle_stats.where("mixed").drop("mixed"), ["shingle"], group_sizes="n")
        .join(shingles)
        .withColumns(counts | bitmap)
        .where(config.is_reached(col("rest"), col("size") + col("rest")))
        .drop("n")
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
