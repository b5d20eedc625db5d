"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors have cosine similarity of at least c if their distance is at most epsilon = sqrt(2 - 2c). Vectors are
projected onto the top principal axes, sorted by grid cell (of width epsilon), and split into blocks. Intervals of
the sorted sequence are then joined recursively: Spark generates the block pairs, and tasks join within each pair.
Projection never increases distance, so interval pairs whose bounding boxes are more than epsilon apart can be
pruned without false negatives. The result is exact.

Pruning efficiency depends on the variance along the top axes. If the vectors are spread evenly over many
dimensions, almost nothing is pruned and the cost is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    reverse,
    shiftright,
    transform,
    when,
    xxhash64,
)

from gustline.functions.numbers import floor_div, is_finite
from gustline.llm.clusters import union_edges, with_components
from gustline.llm.tasks import Columns, map_batches, map_groups
from gustline.llm.words import sizes_to_offsets
from gustline.operators.joins import join_summary
from gustline.storage.scratch import materialize, materialize_and_measure

GRID_AXES = 8

# Each block is replicated per neighbor, so larger blocks reduce shuffle. A task holds two blocks, shuffled in chunks.
BLOCK_BYTES = 32 * 1024**2
_CHUNK_BYTES = 1024**2

# PCA uses at most this many leading embedding dimensions, which bounds the size of the covariance matrix.
_MAX_AXIS_COMPONENTS = 1024
# Spark splits an interval of blocks into 2 ** _SPLIT_BITS parts. A task bisects intervals down to _LEAF_VECTORS.
_SPLIT_BITS = 5
_LEAF_VECTORS = 512
# Tolerance for distance bounds and the float32 prefilter, so that rounding never causes a false negative.
_DISTANCE_TOLERANCE = 1e-3


def _scale_embeddings(
    embeddings: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat float64 values, sizes and norms, scaling each vector by a power of two so squares cannot overflow."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    sizes = pc.list_value_length(embeddings).to_numpy()
    starts = sizes_to_offsets(sizes)[:-1]
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, sizes))
    return values, sizes, np.sqrt(np.add.reduceat(values * values, starts))


def _normalize_embeddings(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize each embedding, then truncate or zero-pad it to `width` dimensions."""
    values, sizes, norms = _scale_embeddings(embeddings)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.arange(len(values)) - sizes_to_offsets(sizes)[rows]
    in_bounds = columns < width
    matrix = np.zeros((len(sizes), width))
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix / norms[:, None]


def _compute_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Compute a partition's Gram matrix. A leading column of ones adds the row count and the column sums."""
    gram = np.zeros((width + 1, width + 1))
    for batch in batches:
        rows = np.insert(_normalize_embeddings(batch["embedding"], width), 0, 1, axis=1)
        gram += rows.T @ rows
    nonzero_indices = np.flatnonzero(gram)
    yield nonzero_indices, gram.flat[nonzero_indices]


def principal_axes(
    points: DataFrame, width: int, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the normalized embeddings and their top principal axes as orthonormal columns."""
    partials = map_batches(
        points.select("embedding"),
        partial(_compute_moments, width=width),
        "entry bigint, total double",
    )
    totals = partials.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros((width + 1, width + 1))
    gram.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    mean = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    return (
        mean,
        np.linalg.eigh(second_moments - np.outer(mean, mean)).eigenvectors[:, ::-1][
            :, :n_axes
        ],
    )


class _Grid(NamedTuple):
    """A grid with its origin at `mean` and cells of width `epsilon` along `axes`."""

    mean: np.ndarray
    axes: np.ndarray
    epsilon: float

    def positions(self, embeddings: pa.Array) -> np.ndarray:
        """Return grid coordinates. The first is the vector size, scaled to put different sizes over epsilon apart."""
        sizes = pc.list_value_length(embeddings).to_numpy()
        return np.column_stack(
            [
                4.0 * sizes,
                (_normalize_embeddings(embeddings, len(self.mean)) - self.mean)
                @ self.axes,
            ]
        )


def _project(batches: Iterator[pa.RecordBatch], grid: _Grid) -> Iterator[Columns]:
    for batch in batches:
        yield *batch.columns, list(grid.positions(batch["embedding"]))


def _serialize_points(points: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, points.schema) as writer:
        writer.write(points)
    return sink.getvalue().to_pybytes()


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Columns]:
    """Split a sorted partition into chunks of same-size vectors, each with its end byte offset and bounding box."""
    partition_id = TaskContext.get().partitionId()
    n_bytes = 0
    for batch in batches:
        positions = batch["position"].flatten().to_numpy().reshape(len(batch), -1)
        points = batch.drop_columns("position")
        sizes = pc.list_value_length(batch["embedding"]).to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(sizes, prepend=0)), len(batch)]
        ):
            n_chunks = min(
                math.ceil(points[start:end].nbytes / chunk_bytes), end - start
            )
            for chunk_start, chunk_end in pairwise(
                start + (end - start) * np.arange(n_chunks + 1) // n_chunks
            ):
                n_bytes += points[chunk_start:chunk_end].nbytes
                low = positions[chunk_start:chunk_end].min(axis=0)
                high = positions[chunk_start:chunk_end].max(axis=0)
                yield [partition_id], [n_bytes], [sizes[chunk_start]], [low], [high], [
                    _serialize_points(points[chunk_start:chunk_end])
                ]


def _build_grid_blocks(
    points: DataFrame, grid: _Grid, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return chunks of points with their grid sort key (`order`) and block index (`place`), and the block count."""
    ddl = f"{points.schema.toNullable().toDDL()}, position array<double>"
    projected = map_batches(points, partial(_project, grid=grid), ddl)
    sort_keys = (
        transform("position", lambda value: floor(value / grid.epsilon)),
        col("position")[1],
        "point",
    )
    sorted_points = projected.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    ddl = "part bigint, end bigint, size int, low array<double>, high array<double>, data binary"
    split_partition = partial(
        _split_into_chunks, chunk_bytes=min(block_bytes, _CHUNK_BYTES)
    )
    chunks = materialize(map_batches(sorted_points, split_partition, ddl), "chunks")

    n_partitions, stride = chunks.agg(F.max("part") + 1, F.max("end")).first()
    # Use enough blocks to produce about two block pairs per core.
    min_blocks = math.isqrt(4 * points.sparkSession.sparkContext.defaultParallelism)
    n_blocks = max(math.ceil(n_partitions * stride / block_bytes), min_blocks)
    ordered = chunks.withColumn("order", col("part") * stride + col("end") - 1)
    return (
        ordered.withColumn(
            "place",
            floor_div(col("order"), math.ceil(n_partitions * stride / n_blocks)),
        ),
        n_blocks,
    )


def candidate_block_pairs(
    blocks: DataFrame, max_block_index: int, n_coordinates: int, epsilon: float
) -> DataFrame:
    """Return block index pairs (`left` <= `right`) whose bounding boxes (`low` to `high`) are within epsilon."""
    coordinates = range(n_coordinates)

    def aggregate_bounds(side: str, shift: int) -> DataFrame:
        boxes = blocks.groupBy(shiftright("place", shift).alias(f"{side}_part")).agg(
            array(*(F.min(col("low")[i]) for i in coordinates)).alias(f"{side}_low"),
            array(*(F.max(col("high")[i]) for i in coordinates)).alias(f"{side}_high"),
        )
        return boxes.withColumn(side, shiftright(f"{side}_part", _SPLIT_BITS))

    def axis_distance(i: int) -> Column:
        left_low, left_high, right_low, right_high = (
            col(f"{side}_{corner}")[i]
            for side in ("left", "right")
            for corner in ("low", "high")
        )
        return greatest(left_low - right_high, right_low - left_high, lit(0.0))

    is_candidate = (col("left_part") <= col("right_part")) & (
        sum(axis_distance(i) ** 2 for i in coordinates) <= epsilon**2
    )
    pairs = blocks.sparkSession.range(1).select(
        col("id").alias("left"), col("id").alias("right")
    )
    for shift in reversed(range(0, max_block_index.bit_length(), _SPLIT_BITS)):
        refined = (
            pairs.join(aggregate_bounds("left", shift), "left")
            .join(aggregate_bounds("right", shift), "right")
            .filter(is_candidate)
        )
        pairs = refined.select(
            col("left_part").alias("left"), col("right_part").alias("right")
        )
    return pairs


def candidate_interval_pairs(
    positions: np.ndarray, left_range: range, right_range: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two equal or disjoint intervals and yield the unique leaf pairs with bounding boxes within epsilon."""
    left = slice(left_range.start, left_range.stop)
    right = slice(right_range.start, right_range.stop)
    gaps = np.maximum(
        positions[left].min(axis=0) - positions[right].max(axis=0),
        positions[right].min(axis=0) - positions[left].max(axis=0),
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    shorter, longer = sorted((left_range, right_range), key=len)
    if len(longer) <= _LEAF_VECTORS:
        yield left, right
        return
    head = longer[: len(longer) // 2]
    tail = longer[len(longer) // 2 :]
    for pair in (
        [(head, head), (head, tail), (tail, tail)]
        if left_range == right_range
        else [(head, shorter), (tail, shorter)]
    ):
        yield from candidate_interval_pairs(positions, *pair, epsilon)


def _cosine_similarities(left_vectors: pa.Array, right_vectors: pa.Array) -> np.ndarray:
    """Compute pairwise float64 cosine similarities between two arrays of same-size vectors."""
    (left, _, left_norms), (right, _, right_norms) = _scale_embeddings(
        left_vectors
    ), _scale_embeddings(right_vectors)
    return (
        left.reshape(len(left_vectors), -1)
        @ right.reshape(len(right_vectors), -1).T
        / np.outer(left_norms, right_norms)
    )


def _similar_pairs(
    embeddings: pa.Array,
    left_range: range,
    right_range: range,
    grid: _Grid,
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield similar pairs between two intervals as two-row index arrays, about `len(embeddings)` pairs at a time."""
    n, size = len(embeddings), len(embeddings[0])
    vectors_f32 = np.empty((n, size), np.float32)
    positions = np.empty((n, grid.axes.shape[1] + 1), order="F")
    for start in range(0, n, _LEAF_VECTORS):
        leaf = slice(start, start + _LEAF_VECTORS)
        vectors_f32[leaf], positions[leaf] = _normalize_embeddings(
            embeddings[leaf], size
        ), grid.positions(embeddings[leaf])
    pairs, n_pairs = [], 0
    for left, right in candidate_interval_pairs(
        positions, left_range, right_range, grid.epsilon
    ):
        is_candidate = (
            vectors_f32[left] @ vectors_f32[right].T >= min_cosine - _DISTANCE_TOLERANCE
        )
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        similarities = _cosine_similarities(
            embeddings[left].take(rows), embeddings[right].take(columns)
        )
        row, column = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (similarities >= min_cosine)
        )
        pairs.append([left.start + rows[row], right.start + columns[column]])
        if (n_pairs := n_pairs + len(row)) >= n:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, range, range]:
    """Deserialize a block pair, returning its points in grid order and the left and right blocks' index ranges."""
    rows = sorted(
        (row for batch in batches for row in batch.to_pylist()),
        key=lambda row: row["order"],
    )
    chunks = [pa.ipc.open_stream(row["data"]).read_next_batch() for row in rows]
    n_left, n_right = (
        sum(
            len(chunk)
            for chunk, row in zip(chunks, rows, strict=True)
            if row["place"] == row[side]
        )
        for side in ("left", "right")
    )
    points = pa.concat_batches(chunks)
    return points, range(n_left), range(len(points) - n_right, len(points))


def _link_blocks(
    batches: Iterator[pa.RecordBatch], grid: _Grid, min_cosine: float
) -> Iterator[Columns]:
    """For one block or a block pair, emit each linked point's link count and an edge to its union-find root."""
    points, left, right = _read_blocks(batches)
    copies = points["copies"].to_numpy()
    n_links = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    if left and right:
        for src, dst in _similar_pairs(
            points["embedding"], left, right, grid, min_cosine
        ):
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            union_edges(roots, src, dst)
    linked = np.flatnonzero(n_links)
    ids = points["vec_id"].to_numpy()
    yield points["point"].take(linked), n_links[linked], ids[linked], ids[roots[linked]]


def _find_similarity_edges(
    points: DataFrame, width: int, min_cosine: float, grid_axes: int, block_bytes: int
) -> DataFrame:
    """Return a row per block pair and linked `point`, with its partial `n_links` and an id edge (`one`, `other`)."""
    ddl = "point bigint, n_links bigint, one bigint, other bigint"
    if not width:
        return points.sparkSession.createDataFrame([], ddl)
    epsilon = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    grid = _Grid(
        *principal_axes(points, min(width, _MAX_AXIS_COMPONENTS), grid_axes), epsilon
    )
    blocks, n_blocks = _build_grid_blocks(points, grid, block_bytes)
    pairs = candidate_block_pairs(blocks, n_blocks - 1, grid.axes.shape[1] + 1, epsilon)
    exploded_pairs = pairs.withColumn(
        "place", explode(array_distinct(array("left", "right")))
    )
    pair_chunks = exploded_pairs.join(
        blocks.select("place", "size", "order", "data"), "place"
    )
    link_pair = partial(_link_blocks, grid=grid, min_cosine=min_cosine)
    return materialize(
        map_groups(pair_chunks, ["left", "right", "size"], link_pair, ddl), "links"
    )


def _digest(embedding: Column) -> Column:
    """Hash an embedding to a 128-bit join key to avoid shuffling the full vector. Returns null for null input."""
    hashes = array(xxhash64(embedding), xxhash64(F.size(embedding), reverse(embedding)))
    return when(embedding.isNotNull(), hashes)


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    grid_axes: int = GRID_AXES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link all (`vec_id`, `embedding`) rows whose float64 cosine similarity is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked rows), `component_id` (minimum id
    in the connected component) and `kept` (whether the row has that id). `grid_axes` and `block_bytes` only affect
    performance.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked. Rows with a null
    id are also unlinked; they have no component and are kept. Vectors of different sizes are never linked. Duplicate
    rows count as linked to each other, and rows with the same id share a component. Other columns are ignored
    regardless of name. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    embedding = when(col("vec_id").isNotNull() & is_valid, col("embedding"))
    rows = vectors.select(col("vec_id").cast("bigint"), embedding.alias("embedding"))
    deduplicated = (
        rows.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    indexed = deduplicated.withColumn("point", monotonically_increasing_id())
    points, width = materialize_and_measure(
        indexed, "points", F.max(F.size("embedding"))
    )
    links = _find_similarity_edges(points, width, min_cosine, grid_axes, block_bytes)

    digest = _digest(col("embedding")).alias("digest")
    representatives = points.select(
        digest, col("vec_id").alias("other"), "copies", "point"
    )
    members = materialize(
        rows.select("vec_id", digest)
        .join(representatives, "digest", "left")
        .drop("digest"),
        "members",
    )
    with_counts = join_summary(
        members,
        links.groupBy("point").agg(F.sum("n_links").alias("n_links")),
        ["point"],
        "left",
    )
    n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    edges = links.select("one", "other").union(members.select("vec_id", "other"))
    return with_components(
        with_counts.select("vec_id", n_links.alias("n_links")), "vec_id", edges
    )
