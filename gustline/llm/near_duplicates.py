"""Near-duplicate detection using a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated, and one representative is hashed into several independent
trees. Each branch samples a few MinHash tokens, and documents that agree on them land in the same node. Then:

1. In each top-level node, the document with the smallest id (the pivot) is compared with all the others and then
   removed. This connects a large cluster of near duplicates in linear time.
2. A node with a single connected component needs no more work. A node with few documents outside its largest
   component is compared exhaustively. All others branch again, until the maximum depth forces a full comparison.
3. Documents that keep colliding are too similar for branching to separate. Their nodes are pooled and compared once.
4. In a node that stays large, the shingles unique to each document are counted. Two documents with many unique
   shingles cannot be similar and are not compared, so pages generated from one template take linear time.

Texts are compared on their full shingle sets in cells of bounded size, so even a skewed node is spread across tasks.
The worst case is a large group just below the similarity threshold whose members have few unique shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gustline.llm.clusters import union_edges, with_components
from gustline.llm.columns import sanitize_text
from gustline.llm.shingles import (
    branch_seeds,
    hash_to_child_nodes,
    intersection_sizes,
    shingle_sets,
)
from gustline.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    slice_by_bytes,
    with_text_fields,
)
from gustline.operators.components import find_component_roots
from gustline.operators.joins import join_summary
from gustline.storage.scratch import materialize, materialize_and_measure

# Node and block sizes weight each document by its shingle count in units of this size, so they also bound memory.
_SHINGLES_PER_WEIGHT = 4096

# A branch samples as many tokens as it can (up to eight) while a pair at the threshold keeps this collision probability.
_BRANCH_COLLISION_PROBABILITY = 0.4
_MAX_TOKENS = 8
# Each node has enough branches for such a pair to collide on this many, on average.
_EXPECTED_SHARED_BRANCHES = 1.6

# Nodes are pooled if that reduces the number of comparisons by at least this factor.
_POOLING_GAIN = 2


@dataclass(frozen=True)
class ChosenPath:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent`. There are enough trees to find a pair at exactly that threshold with probability `recall`, even if
    all `depth` levels are needed. A node branches if more than `node_size` documents lie outside its largest
    component, and is compared in blocks of about `block_size`. Neither size limit drops documents or comparisons.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    depth: int = 5
    node_size: int = 256
    block_size: int = 64

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError("min_percent must be in (0, 100] and recall in (0, 1)")
        if min(self.shingle_words, self.depth, self.node_size, self.block_size) < 1:
            raise ValueError("sizes and depth must be positive")

    @property
    def tokens(self) -> int:
        """The number of MinHash tokens sampled per branch."""
        return max(
            (
                n
                for n in range(1, _MAX_TOKENS + 1)
                if (self.min_percent / 100) ** n >= _BRANCH_COLLISION_PROBABILITY
            ),
            default=1,
        )

    @property
    def stay_chance(self) -> float:
        """The probability that a pair at the similarity threshold collides on a given branch."""
        return (self.min_percent / 100) ** self.tokens

    @property
    def branches(self) -> int:
        """The branching factor below the top level."""
        return math.ceil(_EXPECTED_SHARED_BRANCHES / self.stay_chance)

    @property
    def trees(self) -> int:
        """The number of trees needed to reach `recall`."""
        tree_recall = self.stay_chance
        for _ in range(1, self.depth):
            tree_recall = self.stay_chance * (1 - (1 - tree_recall) ** self.branches)
        return (
            1
            if tree_recall == 1
            else math.ceil(math.log(1 - self.recall, 1 - tree_recall))
        )


def _sketch_texts(texts: pa.Array, search: ChosenPath) -> Columns:
    sets = shingle_sets(texts, search.shingle_words)
    seeds = branch_seeds(np.zeros(1, np.int64), search.trees, search.tokens)
    return (
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        [hash_to_child_nodes(shingles, seeds) for shingles in sets],
    )


def _assign_child_nodes(
    batches: Iterator[pa.RecordBatch], search: ChosenPath
) -> Iterator[Columns]:
    for batch in batches:
        sets = (
            shingles
            for chunk in slice_by_bytes(batch["text"])
            for shingles in shingle_sets(chunk, search.shingle_words)
        )
        children = [
            hash_to_child_nodes(
                shingles,
                branch_seeds(nodes.values.to_numpy(), search.branches, search.tokens),
            )
            for shingles, nodes in zip(sets, batch["nodes"], strict=True)
        ]
        yield batch["doc_id"], batch["weight"], batch["component"], children


def _link_cell(
    batches: Iterator[pa.RecordBatch], search: ChosenPath
) -> Iterator[Columns]:
    cell = pa.concat_batches(list(batches)).sort_by("doc_id")
    sets = [
        shingles
        for chunk in slice_by_bytes(cell["text"])
        for shingles in shingle_sets(chunk, search.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = intersection_sizes(sets)
    is_similar = 100 * intersections >= search.min_percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.arange(len(sets))
    union_edges(roots, *np.nonzero(is_similar))
    ids = cell["doc_id"].to_numpy()
    is_linked = ids != ids[roots]
    yield ids[is_linked], ids[roots[is_linked]]


def _links_in(cells: DataFrame, texts: DataFrame, search: ChosenPath) -> DataFrame:
    """Return a spanning forest of the similarity edges within each cell."""
    cell_texts = cells.distinct().join(texts, "doc_id")
    return map_groups(
        cell_texts,
        ["cell"],
        partial(_link_cell, search=search),
        "one bigint, other bigint",
    )


def _pivot_cells(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Build comparison cells that each hold a node's pivot and one block of its documents."""
    # Round up to a power of two so that near-identical nodes in different trees split the same way and share cells.
    n_blocks = F.pow(2, ceil(log2(ceil(col("total") / search.block_size)))).cast(
        "bigint"
    )
    cell = xxhash64("pivot", n_blocks, pmod(xxhash64("doc_id", "pivot"), n_blocks))
    non_pivots = members.filter(col("doc_id") != col("pivot"))
    return non_pivots.select(
        cell.alias("cell"), explode(array("doc_id", "pivot")).alias("doc_id")
    )


def _filter_multi_component_nodes(members: DataFrame) -> DataFrame:
    """Keep members of multi-component nodes, adding the `largest` component and the weights `inside` and `outside` it."""
    components = members.groupBy("node", "component").agg(
        F.sum("weight").alias("inside")
    )
    node_stats = components.groupBy("node").agg(
        F.max(struct("inside", col("component").alias("largest"))).alias("top"),
        (F.sum("inside") - F.max("inside")).alias("outside"),
    )
    multi_component_nodes = node_stats.filter(col("outside") > 0).select(
        "node", "top.*", "outside"
    )
    return materialize(join_summary(members, multi_component_nodes, ["node"]), "nodes")


def _merge_overlapping_nodes(members: DataFrame) -> DataFrame:
    """Merge nodes with the same largest component into one node, flagged `is_pool`, if they overlap enough."""
    n_pairs = F.sum(col("weight") * col("outside").cast("double"))
    documents = members.groupBy("largest", "doc_id", "weight", "component").agg(
        n_pairs.alias("pairs")
    )
    in_largest = col("component") == col("largest")
    inside = F.sum(when(in_largest, col("weight")))
    outside = F.sum(when(~in_largest, col("weight")))
    pool = struct(
        xxhash64("largest").alias("node"),
        inside.alias("inside"),
        outside.alias("outside"),
    )
    gain = F.sum("pairs") / outside / (inside + outside)
    pools = (
        documents.groupBy("largest")
        .agg(when(gain >= _POOLING_GAIN, pool).alias("pool"))
        .dropna()
    )
    merged_columns = {
        name: coalesce(col("pool")[name], name)
        for name in ("node", "inside", "outside")
    }
    pooled = join_summary(members, pools, ["largest"], "left")
    return (
        pooled.withColumns({**merged_columns, "is_pool": col("pool").isNotNull()})
        .drop("pool")
        .distinct()
    )


def _exhaustive_cells(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Build two-block cells that cover every document pair in a node, except pairs within its largest component."""
    n_outer, n_inner = (
        ceil(col(weight_col) / search.block_size)
        for weight_col in ("outside", "inside")
    )
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = members.withColumn("partner", explode(partner_blocks)).filter(
        col("partner") != block
    )
    cell = xxhash64(
        "node", n_outer, n_inner, least(block, "partner"), greatest(block, "partner")
    )
    return paired.select(cell.alias("cell"), "doc_id")


def _branch(members: DataFrame, texts: DataFrame, search: ChosenPath) -> DataFrame:
    """Assign the members of each node to its child nodes."""
    member_columns = ("doc_id", "weight", "component")
    documents = (
        members.groupBy(*member_columns)
        .agg(collect_set("node").alias("nodes"))
        .join(texts, "doc_id")
    )
    schema = "doc_id bigint, weight bigint, component bigint, nodes array<bigint>"
    children = materialize(
        map_batches(documents, partial(_assign_child_nodes, search=search), schema),
        "children",
    )
    return children.select(*member_columns, explode("nodes").alias("node"))


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against ids that grow with the corpus. A shuffle hash join avoids sorting the texts."""
    return docs.join(
        ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", how
    )


def _list_shingles(texts: pa.Array, search: ChosenPath) -> Columns:
    return [
        [
            shingles.view(np.int64)
            for shingles in shingle_sets(texts, search.shingle_words)
        ]
    ]


def _distant_documents(texts: DataFrame, search: ChosenPath) -> DataFrame:
    """Return the ids of documents with so many unique shingles that no two of them can be similar.

    The similarity of two sets is at most s / (s + a + b), where a and b are their unique shingle counts and s is the
    smaller of their non-unique counts. That is below the threshold if s / (s + 2a) is below it for both documents.
    """
    shingled = with_text_fields(
        texts, partial(_list_shingles, search=search), "shingles array<bigint>"
    )
    exploded = shingled.withColumn("size", F.size("shingles")).select(
        "doc_id", "size", explode("shingles").alias("value")
    )
    shingle_stats = exploded.groupBy("value").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("doc_id", "size"))
    )
    unique_counts = (
        shingle_stats.filter(col("n") == 1)
        .groupBy("doc_id", "size")
        .agg(count("*").alias("own"))
    )
    size, n_unique = col("size"), col("own")
    distant = unique_counts.filter(
        100 * (size - n_unique) < search.min_percent * (size + n_unique)
    )
    duplicate_ids = texts.groupBy("doc_id").count().filter(col("count") > 1)
    return _filter_by_ids(distant.select("doc_id"), duplicate_ids, "left_anti")


def _collapse_distant_members(
    members: DataFrame, texts: DataFrame, search: ChosenPath
) -> DataFrame:
    """Give the unlinked distant documents in `texts` one placeholder component, to skip comparisons among them."""
    linked = members.filter(col("component") != col("doc_id"))
    linked_ids = linked.select(explode(array("doc_id", "component")).alias("doc_id"))
    distant = _filter_by_ids(_distant_documents(texts, search), linked_ids, "left_anti")
    distant, min_doc_id = materialize_and_measure(distant, "distant", F.min("doc_id"))
    with_placeholder = members.join(
        distant.withColumn("stand_in", lit(min_doc_id)), "doc_id", "left"
    )
    return with_placeholder.select(
        "node", "doc_id", "weight", coalesce("stand_in", "component").alias("component")
    )


def _leaf_cells(
    members: DataFrame, texts: DataFrame, search: ChosenPath
) -> Iterator[DataFrame]:
    """Yield the comparison cells of the leaf nodes at each level."""
    is_large = col("outside") > search.node_size
    for level in range(1, search.depth + 1):
        should_branch = is_large & ~col("is_pool") & lit(level < search.depth)
        members = _filter_multi_component_nodes(members)
        merged, n_branching = materialize_and_measure(
            _merge_overlapping_nodes(members), "pools", count_if(should_branch)
        )
        if not (large_leaves := merged.filter(is_large & ~should_branch)).isEmpty():
            members = _filter_multi_component_nodes(
                _collapse_distant_members(
                    members, _filter_by_ids(texts, large_leaves, "left_semi"), search
                )
            )
            merged, n_branching = materialize_and_measure(
                _merge_overlapping_nodes(members), "pools", count_if(should_branch)
            )
        yield _exhaustive_cells(merged.filter(~should_branch), search)
        if not n_branching:
            return
        members = _branch(merged.filter(should_branch), texts, search)


def _find_similarity_edges(
    distinct_sets: DataFrame, docs: DataFrame, search: ChosenPath
) -> DataFrame:
    """Return edges that connect the representative documents of similar shingle sets."""
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    assignments = distinct_sets.select("doc_id", weight, explode("nodes").alias("node"))
    node_stats = assignments.groupBy("node").agg(
        F.min("doc_id").alias("pivot"),
        count("*").alias("n"),
        F.sum("weight").alias("total"),
    )
    members = materialize(
        join_summary(assignments, node_stats.filter(col("n") > 1), ["node"]), "members"
    )
    texts = materialize(_filter_by_ids(docs, members, "left_semi").distinct(), "texts")

    pivot_components = find_component_roots(
        _links_in(_pivot_cells(members, search), texts, search), "one", "other"
    )
    remaining = (
        members.filter((col("doc_id") != col("pivot")) & (col("n") > 2))
        .join(pivot_components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "node", "doc_id", "weight", coalesce("root", "doc_id").alias("component")
        )
    )
    cells = reduce(DataFrame.union, _leaf_cells(remaining, texts, search))
    return _links_in(cells, texts, search).union(pivot_components)


def find_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Cluster rows of `doc_id` and `text` into connected components of near duplicates.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and
    `kept` (whether the document has that id). Every edge is verified against both full shingle sets.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing; it has no
    component and is kept. Rows that share an id are treated as one document, linked if any of their texts matches.
    Texts are never truncated. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    docs = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    schema = "n_shingles bigint, digest binary, nodes array<bigint>"
    sketches = materialize(
        with_text_fields(docs, partial(_sketch_texts, search=search), schema).drop(
            "text"
        ),
        "sketches",
    )
    linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    grouped_by_set = linkable.groupBy("digest", "n_shingles", "nodes")
    distinct_sets = materialize(
        grouped_by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n")),
        "sets",
    )
    duplicate_sets = distinct_sets.filter(col("n") > 1).select(
        "digest", col("doc_id").alias("other")
    )
    exact_match_edges = linkable.join(duplicate_sets, "digest").select(
        col("doc_id").alias("one"), "other"
    )
    edges = exact_match_edges.union(_find_similarity_edges(distinct_sets, docs, search))
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", edges)


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicated on id and text."""
    retained_docs = _filter_by_ids(
        docs, find_near_duplicates(docs, search).filter(~col("kept")), "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema.toNullable())
