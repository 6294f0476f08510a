"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering of documents.

Each document is represented by its set of shingles: n-grams of ``shingle_words`` words, split on whitespace with
A-Z lower-cased. A shorter text forms a single shingle. A null or blank text has an empty set and is never linked.
Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.

Rows are deduplicated by ``doc_id``; where their texts differ, the one with the smallest hash is used. Rows with a
null id are dropped. Columns other than ``doc_id`` and ``text`` are not read.

Identical sets are compared once, under their smallest id. Candidates come from :mod:`feedlens.llm.partenum`. All sets
that share a signature are assigned to the neighbourhood of its pivot, the one with the smallest fingerprint. Every
link therefore falls within a neighbourhood, and sets that share many signatures still share only a few neighbourhoods.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.graph.components import connected_components
from feedlens.graph.edges import vertices_of, with_endpoint_attribute
from feedlens.llm.batches import with_computed_columns
from feedlens.llm.columns import text_or_empty
from feedlens.llm.partenum import PartEnum
from feedlens.llm.tiles import Tile, compare_in_tiles, assign_tiles
from feedlens.llm.words import Ragged, Words, ngrams, text_bytes
from feedlens.plans.joins import join_lookup, bloom_prefilter
from feedlens.plans.sizing import FREE_SHUFFLE_FILES, SMALL_BROADCASTS, session_settings
from feedlens.plans.workspace import ScratchTable, materialize

# A block holds about this many texts, or fewer if they are longer than TYPICAL_BYTES.
BLOCK_TEXTS = 256
TYPICAL_BYTES = 2048

_SHINGLES_PER_PRODUCT = 4096

# Signatures are partitioned by value into these columns and matched one column at a time to bound disk usage.
_WAVES = [f"signatures_{wave}" for wave in range(4)]


def jaccard_components(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for each ``doc_id``.

    Two documents are linked if their similarity is at least ``threshold``. The components are exact, but pairs known
    to be connected are skipped, so cost is linear in the size of a large near-duplicate cluster. The first pass
    compares each set only with its best pivot. The second searches only neighbourhoods that still span components.
    """
    similarity = _Similarity.of(threshold, shingle_words)
    with _generate_candidates(docs, similarity) as candidates:
        first_pass = _compute_components(
            candidates.links(_select_best_pivots(candidates.members), F.col("is_pivot"))
        )
        labels = materialize(
            _relabel_components(
                candidates.texts.select("id", F.col("id").alias("component")),
                first_pass,
            )
        )
        flagged_members = _flag_minority_members(
            _prune_unlinkable_members(
                _filter_multi_component_groups(candidates.members.join(labels, "id")),
                candidates,
            )
        )
        edges = with_endpoint_attribute(
            candidates.links(flagged_members, F.col("is_stray")), labels, "component"
        )
        second_pass = _compute_components(
            edges.select(
                F.col("src_component").alias("src"), F.col("dst_component").alias("dst")
            )
        )
        documents = _relabel_components(
            _relabel_components(
                candidates.documents.withColumn("component", F.col("set_id")),
                first_pass,
            ),
            second_pass,
        )
        return materialize(
            documents.select(
                "doc_id", "n_shingles", F.col("component").alias("component_id")
            )
        )


def jaccard_links(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to sets.

    Links have ``set_a`` < ``set_b`` and their ``jaccard`` similarity; the mapping has ``doc_id``, ``n_shingles`` and
    ``set_id``. The number of links is quadratic in the size of a near-duplicate cluster, so prefer
    :func:`jaccard_components` when only the clusters are needed.
    """
    similarity = _Similarity.of(threshold, shingle_words)
    with _generate_candidates(docs, similarity) as candidates:
        tiles = candidates.tiles(candidates.members, None)
        links = compare_in_tiles(
            tiles, similarity.all_links, "set_a long, set_b long, jaccard double"
        )
        return materialize(links.distinct()), candidates.documents.select(
            "doc_id", "n_shingles", "set_id"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each component, preserving all columns."""
    components = jaccard_components(docs, threshold, shingle_words)
    canonical_ids = components.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    # The aggregation shuffles the rows by id anyway, so a broadcast join would save nothing.
    df = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids.hint("merge"), "doc_id", "left_semi"
    )
    return (
        df.groupBy("doc_id")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _Similarity:
    """Executor-side computation of shingle sets, signatures and exact Jaccard similarity."""

    threshold: Fraction
    shingle_words: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> "_Similarity":
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        return cls(Fraction(threshold).limit_denominator(1_000_000), shingle_words)

    def sets(self, texts: pa.Array) -> Ragged:
        return ngrams(Words(text_bytes(texts)).hashes(), self.shingle_words).distinct()

    def profile(self, texts: pa.Array) -> tuple:
        scheme = PartEnum(self.threshold)
        sets = self.sets(texts)
        rows = sets.rows()
        digests = np.frombuffer(
            b"".join(hashlib.blake2b(row, digest_size=16).digest() for row in rows),
            np.int64,
        )
        min_matches = [scheme.matches_needed(len(row)) for row in rows]
        signatures = Ragged.from_arrow(
            pa.array([scheme.signatures(row) for row in rows], pa.list_(pa.int64()))
        )
        wave_ids = signatures.values % len(_WAVES)
        waves = (
            signatures.where(wave_ids == wave).to_arrow() for wave in range(len(_WAVES))
        )
        return sets.sizes, digests[::2], digests[1::2], min_matches, *waves

    def all_links(self, tile: Tile) -> tuple:
        left, right, jaccard = self._similar_pairs(tile)
        ids = tile.column("id").to_numpy()
        return ids[np.minimum(left, right)], ids[np.maximum(left, right)], jaccard

    def spanning_links(self, tile: Tile) -> tuple:
        left, right, _ = self._similar_pairs(tile)
        ids = tile.column("id").to_numpy()
        roots = ids[tile.roots(left, right)]
        return roots[roots != ids], ids[roots != ids]

    def _similar_pairs(self, tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = self.sets(tile.column("text"))
        intersection = _intersection_sizes(sets, tile.left, tile.right)
        union = sets.sizes[tile.left, None] + sets.sizes[tile.right] - intersection
        left, right = tile.pairs(
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        cells = tile.cells(left, right)
        return left, right, intersection[cells] / union[cells]


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying 0/1 incidence matrices. Not valid for self-pairs."""
    _, shingle_idx, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    shared = Ragged(np.cumsum(is_shared)[shingle_idx] - 1, sets.bounds).where(
        is_shared[shingle_idx]
    )
    row_idx, n_shared = shared.owners, is_shared.sum()
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        in_chunk = (shared.values >= start) & (
            shared.values < start + _SHINGLES_PER_PRODUCT
        )
        incidence = np.zeros(
            (len(sets.sizes), min(_SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        incidence[row_idx[in_chunk], shared.values[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class _Candidates:
    """Candidate shingle sets for the similarity join.

    ``documents`` maps every ``doc_id`` to its ``set_id``. ``members`` has one row per candidate ``id`` and
    neighbourhood (``group``), with its number of signature ``matches``. ``texts`` holds each candidate's ``text``.
    """

    similarity: _Similarity
    documents: DataFrame
    members: DataFrame
    texts: DataFrame

    def tiles(self, members: DataFrame, is_probe: Column | None) -> DataFrame:
        block_fraction = (
            F.greatest(F.col("n_bytes") / TYPICAL_BYTES, F.lit(1)) / BLOCK_TEXTS
        )
        tiled = assign_tiles(members, block_fraction, is_probe).select(
            "group", "id", "block", "left_block", "right_block"
        )
        return tiled.join(self.texts, "id")

    def links(self, members: DataFrame, is_probe: Column) -> DataFrame:
        """Return spanning edges (``src``, ``dst``) that connect each probe to the similar members of its group."""
        return compare_in_tiles(
            self.tiles(members, is_probe),
            self.similarity.spanning_links,
            "src long, dst long",
        )


@contextmanager
def _generate_candidates(
    docs: DataFrame, similarity: _Similarity
) -> Iterator[_Candidates]:
    docs = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        F.xxhash64("text").alias("text_hash"),
    )
    with session_settings(docs.sparkSession, FREE_SHUFFLE_FILES | SMALL_BROADCASTS):
        signature_fields = ", ".join(
            f"{signature_col} array<long>" for signature_col in _WAVES
        )
        schema = f"n_shingles long, fingerprint long, checksum long, needed long, {signature_fields}"
        profiled = with_computed_columns(
            docs, F.col("text"), similarity.profile, schema
        )
        profiles = ScratchTable(
            profiled.withColumn("n_bytes", F.octet_length("text")).drop("text")
        )
        documents = materialize(_with_set_ids(profiles.rows))
        unique_sets = documents.where(
            F.col("doc_id") == F.col("set_id")
        ).withColumnRenamed("doc_id", "id")
        members = materialize(_build_neighbourhoods(profiles.rows, unique_sets))
        profiles.discard()

        prefiltered_docs = bloom_prefilter(
            docs.withColumnRenamed("doc_id", "id"), members
        )
        candidate_docs = prefiltered_docs.join(
            members, ["id", "text_hash"], "left_semi"
        )
        texts = ScratchTable(
            candidate_docs.dropDuplicates(["id", "text_hash"]).select("id", "text")
        )
        try:
            yield _Candidates(similarity, documents, members, texts.rows)
        finally:
            texts.discard()


def _with_set_ids(profiles: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and add ``set_id``, the smallest id among documents with the same non-empty set."""
    profile = F.struct(
        "text_hash", "n_bytes", "n_shingles", "fingerprint", "checksum", "needed"
    )
    documents = (
        profiles.groupBy("doc_id")
        .agg(F.min(profile).alias("profile"))
        .select("doc_id", "profile.*")
    )
    canonical_ids = documents.groupBy("fingerprint", "checksum").agg(
        F.min("doc_id").alias("set_id")
    )
    set_id = F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(F.col("doc_id"))
    return join_lookup(
        documents, canonical_ids, ["fingerprint", "checksum"]
    ).withColumn("set_id", set_id)


def _match_signatures(profiles: DataFrame, signature_col: str) -> DataFrame:
    """Count the signatures shared between distinct sets, per ``id`` and pivot fingerprint (``group``)."""
    exploded = profiles.select(
        F.col("doc_id").alias("id"),
        "fingerprint",
        F.explode(signature_col).alias("signature"),
    )
    bounds = exploded.groupBy("signature").agg(
        F.min("fingerprint").alias("group"), F.max("fingerprint").alias("last")
    )
    shared = materialize(bounds.where(F.col("group") != F.col("last")).drop("last"))
    return materialize(
        exploded.join(shared, "signature")
        .groupBy("id", "group")
        .agg(F.count("*").alias("matches"))
    )


def _build_neighbourhoods(profiles: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Return the neighbourhood memberships of sets with enough signature matches to have a link."""
    return (
        reduce(
            DataFrame.union,
            (_match_signatures(profiles, signature_col) for signature_col in _WAVES),
        )
        .groupBy("id", "group")
        .agg(F.sum("matches").alias("matches"))
        .join(unique_sets, "id")
        .withColumn("all_matches", F.sum("matches").over(Window.partitionBy("id")))
        .where(F.col("all_matches") >= F.col("needed"))
        .withColumn("is_pivot", F.col("group") == F.col("fingerprint"))
        .select(
            "group", "id", "matches", "is_pivot", "text_hash", "n_bytes", "n_shingles"
        )
    )


def _select_best_pivots(members: DataFrame) -> DataFrame:
    """For each set, keep the neighbourhood where it is the pivot and the other one with the most matches."""
    window = Window.partitionBy("id", "is_pivot").orderBy(F.desc("matches"), "group")
    return members.withColumn("choice", F.row_number().over(window)).where(
        F.col("choice") == 1
    )


def _compute_components(links: DataFrame) -> DataFrame:
    links = materialize(links)
    return materialize(
        connected_components(links, vertices_of(links)).select("id", "component")
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` by looking it up as an ``id`` in ``components``, leaving unmatched values unchanged."""
    joined = join_lookup(
        df, components.toDF("component", "merged"), "component", "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Keep the members of neighbourhoods that span more than one component."""
    groups = members.groupBy("group").agg(
        (F.min("component") != F.max("component")).alias("is_divided")
    )
    return materialize(
        join_lookup(members, groups.where("is_divided"), "group", "left_semi")
    )


def _prune_unlinkable_members(members: DataFrame, candidates: _Candidates) -> DataFrame:
    """Drop members that cannot link to another component, such as those that only share boilerplate.

    The overlap of a cross-component pair consists of ``outward`` shingles, which occur in multiple components. For
    threshold ``t``, these must make up at least a fraction ``t`` of each set. Similar sets also overlap by at least
    ``t / (1 + t)`` of their combined size, so their slacks ``(1 + t) * outward - 2 * t * size`` must sum to 0 or more.
    """
    similarity = candidates.similarity
    texts = candidates.texts.join(members.select("id", "component").distinct(), "id")
    sets = with_computed_columns(
        texts,
        F.col("text"),
        lambda batch: [similarity.sets(batch).to_arrow()],
        "set array<long>",
    )
    sets_table = ScratchTable(sets.drop("text"))
    shingles = sets_table.rows.select(
        "id", "component", F.explode("set").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_outward")
    )
    cross_component_shingles = join_lookup(
        shingles, shingle_flags.where("is_outward"), "shingle", "left_semi"
    )
    members = members.join(
        cross_component_shingles.groupBy("id").agg(F.count("*").alias("outward")), "id"
    )

    numer = similarity.threshold.numerator
    denom = similarity.threshold.denominator
    members = members.withColumn(
        "slack", F.col("outward") * (denom + numer) - F.col("n_shingles") * 2 * numer
    )
    members = materialize(
        members.where(F.col("outward") * denom >= F.col("n_shingles") * numer)
    )
    sets_table.discard()
    max_slack = members.groupBy("group").agg(F.max("slack").alias("best_slack"))
    return join_lookup(members, max_slack, "group").where(
        F.col("slack") + F.col("best_slack") >= 0
    )


def _flag_minority_members(members: DataFrame) -> DataFrame:
    """Flag members outside their neighbourhood's largest component; every missing link has a flagged endpoint."""
    sizes = members.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    flagged = join_lookup(members, largest, "group").withColumn(
        "is_stray", F.col("component") != F.col("largest")
    )
    return materialize(flagged.select("group", "id", "n_bytes", "is_stray"))
