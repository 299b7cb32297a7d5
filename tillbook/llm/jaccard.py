"""Near-duplicate detection using the connected components of an exact Jaccard self-join on word shingles.

Candidates come from the size-aware heavy-light filter in :mod:`tillbook.llm.overlap`, which has no false negatives.
One near-duplicate group may contain a third of the corpus, so pairs are never enumerated. Instead:

1. Reduce each set to its shared shingles, and collapse equivalent sets into one representative.
2. Partition the remaining sets into *blocks* of bounded size, co-locating likely matches. Choose the size boundary
   between light and heavy sets that minimizes the estimated cost.
3. Join each block with itself and with one pivot from each long posting list that has entries in the block. This
   connects even the largest groups with linear work.
4. Consider only the posting lists that still span multiple components. A set probes (is joined with) each block in
   which such a list has a candidate from a larger component. This guarantees that every similar pair is connected.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.arrays import iter_batch_slices, unpack_list_array
from tillbook.llm.corpus import (
    select_id_and_text,
    ensure_min_partitions,
    deduplicate_by_id,
    exclude_ids,
)
from tillbook.llm.overlap import SUBSET_SIZE, SizeAwareFilter
from tillbook.llm.shingles import approx_document_frequency, build_shared_shingle_sets
from tillbook.llm.tasks import cogroup_by_block, eager_shuffle_cleanup
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

BLOCK_SHINGLES = 250_000
LONG_POSTING_LIST_SIZE = 32

# Fixed per-set cost added to its shingle count. This also bounds the number of sets per block.
_SET_OVERHEAD = 64
# Cost ratio: each subset is a shuffled row, whereas posting list entries are scanned in memory.
_SCANNED_ENTRIES_PER_ROW = 16
_MAX_LIGHT_PREFIX_LENGTH = 48
_EDGES_SCHEMA = "source bigint, target bigint"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labeling each document with the smallest id in its component.

    Text is tokenized on ASCII whitespace and A-Z are lowercased. Two documents share an edge if the Jaccard similarity
    of their shingle sets is at least ``threshold``, which must exceed 0.5. A text shorter than ``shingle_words`` words
    yields one shingle. A null or blank text has no shingles and no edges. ``boundary``, the maximum size of a light
    set, is chosen by estimated cost unless given; neither it nor ``block_shingles`` affects the result.

    Rows with a null id are dropped, duplicate ids keep the row with the greatest text, other columns are ignored,
    and an empty input returns no rows.
    """
    min_similarity = Fraction(str(threshold))
    if not Fraction(1, 2) < min_similarity <= 1 or min_similarity.denominator > 10**6:
        raise ValueError(
            "the threshold must be above 0.5 and at most 1, with at most six decimals"
        )
    with eager_shuffle_cleanup(docs.sparkSession):
        sets = build_shared_shingle_sets(
            ensure_min_partitions(select_id_and_text(deduplicate_by_id(docs))),
            shingle_words,
            min_similarity,
        )
        representatives, duplicate_edges = _collapse_equivalent_sets(
            sets.filter("n_shared > 0"), min_similarity
        )
        blocked_sets = _assign_blocks(representatives, block_shingles)
        candidate_filter = SizeAwareFilter(
            min_similarity,
            (
                choose_size_boundary(blocked_sets, min_similarity)
                if boundary is None
                else boundary
            ),
        )

        singletons = blocked_sets.withColumn("component", col("doc_id"))
        initial_components = connected_components(
            _link(
                singletons,
                _pivot_probes(singletons, candidate_filter),
                candidate_filter,
                among_residents=True,
            )
        )
        component_sizes = materialize(
            initial_components.groupBy("component").agg(count("*").alias("members"))
        )
        labeled_sets = lookup_join(
            _with_component(blocked_sets, initial_components, "component"),
            component_sizes,
            "component",
        ).fillna({"members": 1})
        cross_component_edges = _link(
            labeled_sets,
            _cross_component_probes(labeled_sets, candidate_filter),
            candidate_filter,
            among_residents=False,
        )

        components = connected_components(
            initial_components.toDF("source", "target")
            .union(cross_component_edges)
            .union(duplicate_edges)
        )
        min_ids = materialize(
            components.groupBy("component").agg(F.min("node").alias("smallest"))
        )
        component_labels = materialize(
            lookup_join(components, min_ids, "component").select("node", "smallest")
        )
    return _with_component(
        sets.select("doc_id", col("size").alias("n_shingles")),
        component_labels,
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    return exclude_ids(deduplicate_by_id(docs), groups.filter("doc_id != component_id"))


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the size cutoff where enumerating subsets saves the most over posting list scans, or 0 if none saves.

    Subsets prune unrelated candidates from a set's posting lists, but not its ``family``, which shares those subsets.
    """
    full_prefix_length = floor(col("size") * float(1 - threshold)) + SUBSET_SIZE
    prefix_length = least(
        full_prefix_length - col("size") + col("n_shared"), "n_shared"
    ).cast("int")

    def add_unrelated_count(acc: Column, key: Column) -> Column:
        return acc + greatest(approx_document_frequency(key) - col("family"), lit(0.0))

    unrelated_count = aggregate(
        F.slice("shared", 1, prefix_length), lit(0.0), add_unrelated_count
    )
    saving = (
        prefix_length
        + unrelated_count / _SCANNED_ENTRIES_PER_ROW
        - prefix_length * (prefix_length - 1) / 2
    )
    could_be_light = (full_prefix_length <= _MAX_LIGHT_PREFIX_LENGTH) & (
        col("size") <= _MAX_LIGHT_PREFIX_LENGTH**2
    )
    savings_by_size = sorted(
        sets.filter(could_be_light).groupBy("size").agg(F.sum(saving)).collect()
    )
    cumulative_savings = [0.0, *accumulate(saving for _, saving in savings_by_size)]
    return [0, *(size for size, _ in savings_by_size)][
        cumulative_savings.index(max(cumulative_savings))
    ]


def _collapse_equivalent_sets(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return one representative per group of equivalent sets, and edges from the other members to it.

    Sets are equivalent if they are similar to each other and have the same similarity to every other set.
    """
    union_size = 2 * col("size") - col("n_shared")
    collapsible_sets = sets.filter(
        col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    representatives = collapsible_sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    sets = lookup_join(
        sets, materialize(representatives.filter("copies > 1")), "digest"
    ).fillna({"copies": 1})
    return sets.filter("first IS NULL OR first = doc_id"), sets.filter(
        "first != doc_id"
    ).select("doc_id", "first")


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Add a ``block`` column that co-locates sets by anchor, salting oversized groups into dedicated blocks."""
    sets = sets.withColumn("load", (col("n_shared") + _SET_OVERHEAD) / block_shingles)
    anchor_stats = materialize(
        sets.groupBy("anchor").agg(
            F.sum("copies").alias("family"), F.sum("load").alias("loads")
        )
    )
    total_load = anchor_stats.agg(zeroifnull(F.sum("loads"))).first()[0]
    num_blocks = max(
        math.ceil(total_load), sets.sparkSession.sparkContext.defaultParallelism
    )
    salted_block = xxhash64("anchor", pmod(xxhash64("doc_id"), ceil("loads")))
    block = when(col("loads") > 1, salted_block).otherwise(
        pmod(xxhash64("anchor"), lit(num_blocks))
    )
    sets = lookup_join(sets, anchor_stats, "anchor", "inner")
    return materialize(
        sets.select(
            "doc_id",
            "size",
            "n_shared",
            "shared",
            "family",
            "load",
            block.alias("block"),
        )
    )


def _build_postings(
    sets: DataFrame, candidate_filter: SizeAwareFilter, *further: str
) -> DataFrame:
    """Return one row per posting list entry, with the set's id, size, block and the integer columns in ``further``."""
    passthrough_cols = ["doc_id", "size", "block", *further]

    def explode_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, length in iter_batch_slices(
                unpack_list_array(batch["shared"])[1], BLOCK_SHINGLES // 4
            ):
                chunk = batch.slice(offset, length)
                row_indices, *columns = candidate_filter.entries(
                    *unpack_list_array(chunk["shared"]), chunk["size"].to_numpy()
                )
                columns = [
                    *chunk.select(passthrough_cols).take(row_indices).columns,
                    *(pa.array(c, pa.int64()) for c in columns),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "signature", "reach", "weight"]
                )

    schema = ", ".join(
        f"{name} bigint" for name in [*passthrough_cols, "signature", "reach", "weight"]
    )
    return sets.select(*passthrough_cols, "shared").mapInArrow(explode_postings, schema)


def _pivot_probes(sets: DataFrame, candidate_filter: SizeAwareFilter) -> DataFrame:
    """Return ``(doc_id, block)`` probes pairing one pivot per long posting list with every block the list spans."""
    pivot = min_by("doc_id", xxhash64("signature", "doc_id")).alias("doc_id")
    block_pivots = materialize(
        _build_postings(sets, candidate_filter)
        .groupBy("signature", "block")
        .agg(pivot, count("*").alias("length"))
    )
    is_long = (count("*") > 1) & (F.sum("length") >= LONG_POSTING_LIST_SIZE)
    pivots = materialize(
        block_pivots.groupBy("signature")
        .agg(pivot, is_long.alias("is_long"))
        .filter("is_long")
    )
    return (
        lookup_join(block_pivots.drop("doc_id"), pivots, "signature", "inner")
        .select("doc_id", "block")
        .distinct()
    )


def _cross_component_probes(
    sets: DataFrame, candidate_filter: SizeAwareFilter
) -> DataFrame:
    """Return ``(doc_id, block)`` for each other block where a set may have a match in a component of higher ``rank``.

    Larger components rank higher, so members of a very large group are not replicated to other blocks. They
    contribute only one aggregate per posting list and block.
    """
    postings = _build_postings(sets, candidate_filter, "component", "members")
    postings = postings.withColumns(
        {
            "rank": struct("members", "component"),
            "can_be_smaller": expr("reach >= size"),
        }
    )
    block_stats = materialize(
        postings.groupBy(
            "signature",
            col("block").alias("host"),
            col("can_be_smaller").alias("has_smaller"),
        ).agg(
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
        )
    )
    is_unresolved = expr(
        "min(lowest) < max(highest) AND min(host) < max(host) AND any(has_smaller)"
    ).alias("is_open")
    unresolved_lists = materialize(
        block_stats.groupBy("signature")
        .agg(F.max("highest").alias("top"), is_unresolved)
        .filter("is_open")
    )
    probe_postings = materialize(
        lookup_join(postings, unresolved_lists, "signature", "inner").filter(
            "rank < top"
        )
    )
    unresolved_block_stats = materialize(
        block_stats.join(unresolved_lists, "signature", "semi")
    )
    candidates = lookup_join(
        probe_postings, unresolved_block_stats, "signature", "inner"
    ).filter(
        "host != block AND rank < highest AND smallest <= reach AND size <= farthest"
        " AND (can_be_smaller OR has_smaller)"
    )
    probes = candidates.groupBy("doc_id", "host").agg(F.sum("weight").alias("weight"))
    return probes.filter(col("weight") >= SUBSET_SIZE).select(
        "doc_id", col("host").alias("block")
    )


def _link(
    sets: DataFrame,
    probes: DataFrame,
    candidate_filter: SizeAwareFilter,
    among_residents: bool,
) -> DataFrame:
    def find_block_edges(block_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        return candidate_filter.link_block(block_table, probe_table, among_residents)

    probe_sets = sets.drop("block").join(materialize(probes), "doc_id")
    return cogroup_by_block(
        sets,
        probe_sets,
        find_block_edges,
        _EDGES_SCHEMA,
        "doc_id",
        col("load"),
        unvisited=among_residents,
    )


def _with_component(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    """Add each document's component from ``(node, component)``, defaulting to its own id if it has no edges."""
    return lookup_join(rows, components.toDF("doc_id", name), "doc_id").withColumn(
        name, coalesce(name, "doc_id")
    )
