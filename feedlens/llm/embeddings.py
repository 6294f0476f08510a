"""Near-duplicate detection for embeddings: random-hyperplane LSH, exact cosine similarity and connected components.

A vector's sketch holds one sign bit per random hyperplane (Charikar, 2002). Each hash table uses a few of these bits
as its bucket key. Only ids and sketches are replicated to all tables. Full vectors are joined in for candidates with
a similar sketch in the same bucket, and each pair is verified only in the first table where it collides.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.graph.components import connected_components
from feedlens.graph.edges import vertices_of
from feedlens.llm.batches import with_computed_columns
from feedlens.llm.tiles import Tile, compare_in_tiles, assign_tiles
from feedlens.plans.joins import join_lookup
from feedlens.plans.workspace import ScratchTable, materialize

BUCKET_VECTORS = 256
BLOCK_VECTORS = 1024
MIN_SKETCH_BITS = 256

# A group id stores the bucket key in this many low bits and the hash table index in the high bits.
_BUCKET_BITS = 48


def embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, miss_rate: float = 1e-6, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the row with that id.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    The false negative rate is at most ``miss_rate`` for pairs exactly at the threshold, regardless of table size,
    and far lower for closer pairs. Identical vectors are deduplicated before comparison. Links are counted within
    tiles, so the full edge list is never materialized.

    Vectors that are null, empty or all zero, or have a null or non-finite element, are never linked; nor are vectors
    of different dimensions. Duplicate ids are reduced to one row, keeping the maximum valid vector. Rows with a null
    id are dropped, and other columns are not read.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    df = vectors.select(
        F.col("vec_id").cast("long"),
        _valid_vector_or_null(F.col("embedding")).alias("vector"),
    )
    df = (
        df.where(F.isnotnull("vec_id"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    digest = F.when(
        F.isnotnull("vector"),
        F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector")),
    )
    df = materialize(df.withColumn("digest", digest))
    by_digest = df.where(F.isnotnull("digest")).groupBy("digest")
    unique_vectors = ScratchTable(
        by_digest.agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        ),
        vectors=F.count("*"),
    )

    lsh = SignHashing.plan(
        unique_vectors.measured["vectors"], threshold, miss_rate, seed
    )
    link_stats = _link_similar_vectors(
        unique_vectors.rows.select("id", "copies", "vector"), lsh
    )
    edges = link_stats.select(F.col("id").alias("src"), F.col("root").alias("dst"))
    vector_stats = (
        unique_vectors.rows.drop("vector")
        .join(link_stats.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(edges, vertices_of(edges)), "id", "left")
    )
    component = F.coalesce("component", "id", "vec_id")
    return join_lookup(df.drop("vector"), vector_stats, "digest", "left").select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    return F.when(
        (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull), vector
    )


def _link_similar_vectors(vectors: DataFrame, lsh: "SignHashing") -> DataFrame:
    """Return the linked row count (``links``) and smallest connected id (``root``) per tile and linked ``id``."""
    sketched = with_computed_columns(
        vectors, F.col("vector"), lsh.sketch, "sketch binary, groups array<long>"
    )
    sketches = materialize(sketched.select("id", "sketch", "groups"))
    block_fraction = F.lit(1 / BLOCK_VECTORS)
    buckets = assign_tiles(
        sketches.select("id", "sketch", F.explode("groups").alias("group")),
        block_fraction,
    )
    candidates = materialize(
        compare_in_tiles(
            buckets, lsh.screen, "group long, id long, sketch binary"
        ).distinct()
    )
    tiles = assign_tiles(candidates, block_fraction).join(vectors, "id")
    return materialize(
        compare_in_tiles(tiles, lsh.verify, "id long, links long, root long")
    )


@dataclass(frozen=True)
class SignHashing:
    """Random-hyperplane LSH parameters and the executor-side sketching, screening and verification steps."""

    threshold: float
    seed: int
    tables: int
    table_bits: int
    sketch_bits: int
    max_differing_bits: int

    @classmethod
    def plan(
        cls, vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "SignHashing":
        """Choose enough bits to keep buckets small and enough hash tables to meet ``miss_rate``.

        Half of the error budget covers pairs that never collide. The other half covers pairs rejected by the sketch
        Hamming distance filter, using Hoeffding's bound.
        """
        mismatch_prob = math.acos(threshold) / math.pi
        table_bits = min(_BUCKET_BITS, max(2, (vectors // BUCKET_VECTORS).bit_length()))
        n_tables = math.ceil(
            math.log(miss_rate / 2) / math.log1p(-((1 - mismatch_prob) ** table_bits))
        )
        sketch_bits = 64 * math.ceil(max(MIN_SKETCH_BITS, n_tables * table_bits) / 64)
        tolerance = math.sqrt(sketch_bits * math.log(2 / miss_rate) / 2)
        return cls(
            threshold,
            seed,
            n_tables,
            table_bits,
            sketch_bits,
            int(mismatch_prob * sketch_bits + tolerance),
        )

    def sketch(self, vectors: pa.Array) -> tuple:
        """Compute each vector's sketch and its bucket in every hash table."""
        matrix, _ = _scaled_matrix(vectors)
        hyperplanes = np.random.default_rng(self.seed).standard_normal(
            (matrix.shape[1], self.sketch_bits)
        )
        sign_bits = matrix @ hyperplanes > 0
        groups = np.arange(self.tables) << _BUCKET_BITS | self._buckets(
            sign_bits, self.tables
        )
        return [row.tobytes() for row in np.packbits(sign_bits, axis=1)], list(groups)

    def screen(self, tile: Tile) -> list[pa.Array]:
        """Return the rows of this tile that belong to at least one candidate pair."""
        candidate_idx = np.flatnonzero(
            np.bincount(np.concatenate(self._new_pairs(tile)))
        )
        return [
            tile.column(name).take(candidate_idx) for name in ("group", "id", "sketch")
        ]

    def verify(self, tile: Tile) -> tuple:
        """Check exact cosine similarity in a tile; return each linked id, its link count and smallest connected id."""
        left, right = self._new_pairs(tile)
        matrix, dims = _scaled_matrix(tile.column("vector"))
        norms = np.linalg.norm(matrix, axis=1)
        dot_products = matrix[tile.left] @ matrix[tile.right].T
        cosines = dot_products[tile.cells(left, right)] / (norms[left] * norms[right])
        is_link = (cosines >= self.threshold) & (dims[left] == dims[right])
        left, right = left[is_link], right[is_link]

        ids = tile.column("id").to_numpy()
        copies = tile.column("copies").to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        return (
            ids[n_links > 0],
            n_links[n_links > 0],
            ids[tile.roots(left, right)][n_links > 0],
        )

    def _buckets(self, sign_bits: np.ndarray, n_tables: int) -> np.ndarray:
        bands = sign_bits[:, : n_tables * self.table_bits].reshape(
            len(sign_bits), n_tables, self.table_bits
        )
        return bands @ (1 << np.arange(self.table_bits))

    def _new_pairs(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs with similar sketches that did not collide in an earlier hash table."""
        sketches = np.frombuffer(b"".join(tile.column("sketch").to_pylist()), np.uint8)
        sign_bits = np.unpackbits(sketches).reshape(-1, self.sketch_bits)
        signs = sign_bits.astype(np.float32) * 2 - 1
        agreement = signs[tile.left] @ signs[tile.right].T
        left, right = tile.pairs(
            agreement >= self.sketch_bits - 2 * self.max_differing_bits
        )
        for bucket in self._buckets(
            sign_bits, tile.column("group")[0].as_py() >> _BUCKET_BITS
        ).T:
            no_collision = bucket[left] != bucket[right]
            left = left[no_collision]
            right = right[no_collision]
        return left, right


def _scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as rows of a zero-padded matrix, along with their original dimensions.

    Each row is scaled by a power of two, which is exact and prevents overflow or underflow when squaring.
    """
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents), dims
