"""Cluster near-duplicate vectors by cosine similarity.

1. Identical vectors are deduplicated to one point, which is reduced to a sketch of hyperplane
   signs.
2. The sketches are bucketed in several LSH tables. A point's vector is shuffled for an exact cosine
   check only if its bucket contains a similar sketch.
3. A pair is counted only in the first table where it collides, so tasks emit a count and at most
   one edge per point instead of all pairs.

A large group of near-duplicates would skew its buckets in every table. However, points within half
the threshold angle of a common centre are guaranteed to match. Matches within such a ball are
counted without comparisons, and its members are compared only with the bucket's other points, block
by block.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    size,
    struct,
    xxhash64,
)

from starsift.llm.batches import Batches, build_keyed_batch
from starsift.llm.blocks import (
    WORK_UNIT_COLUMNS,
    assign_single_work_unit,
    assign_block_pairs,
    map_units,
)
from starsift.llm.components import connected_components, union_components
from starsift.llm.documents import (
    hint_hash_join,
    materialize_and_clean_shuffle,
    join_document_attributes,
)
from starsift.llm.hyperplanes import SKETCH_COLUMNS, SignTables, compute_sketches
from starsift.operators.joins import join_table
from starsift.operators.ordering import deduplicate_by_max, most_frequent, top_per_group
from starsift.sources.tables import union_all

THRESHOLD = 0.93
RECALL = 0.999

# Target number of points per LSH bucket. A bucket larger than one block is considered oversized.
BUCKET_SIZE = 256
BLOCK_SIZE = 1024

# Number of LSH tables shuffled per pass, which bounds the search's disk usage.
_TABLES_PER_PASS = 16

# Points sampled to estimate an oversized bucket's centre. No centre can add or lose a match.
_CENTER_SAMPLE_SIZE = 31

# Prevents rounding errors from assigning a point on a ball's boundary to that ball.
_EPSILON = 1e-9

_POINT_KEY = ["vec_id", "digest"]
_MATCH_SCHEMA = "vec_id bigint, digest bigint, links bigint, parent bigint"
_SKETCH_SCHEMA = ", ".join(f"{name} bigint" for name in SKETCH_COLUMNS)


def find_similar_vectors(
    df: DataFrame,
    threshold: float = THRESHOLD,
    label: str | None = "label",
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Match rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Vectors are compared only if they have the same dimension and the same ``label`` (unless that is
    ``None``). Each match is found with probability at least ``recall`` and is verified in double
    precision.

    Adds ``n_links``, the number of other vectors matched directly; ``component_id``, the smallest
    ``vec_id`` in the connected component; and ``kept``, true for the row with that id. A vector
    never matches if it is null, empty or zero, has a null or non-finite element, or has a null
    label. A row with a null id never matches either; it has no component and is kept. Duplicate
    rows count as one vector and get the same result; different vectors with the same id share a
    component. Empty input produces empty output, and other columns pass through unless an added
    column has the same name.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and block_size > 0):
        raise ValueError(
            "The threshold and the recall lie between 0 and 1; blocks hold 1 or more."
        )
    label_expr = col(label) if label else lit(0)
    key_exprs = {
        "vec_id": col("vec_id").cast("bigint"),
        "digest": xxhash64(label_expr, "embedding"),
    }
    vectors = (
        df.filter(
            label_expr.isNotNull()
            & key_exprs["vec_id"].isNotNull()
            & (size("embedding") > 0)
        )
        .select(
            *key_exprs.values(), xxhash64(label_expr, size("embedding")), "embedding"
        )
        .toDF(*_POINT_KEY, "group", "vector")
    )
    sketches = materialize_and_clean_shuffle(_sketch_vectors(vectors, seed).distinct())
    dedup_keys = ["digest", "group", *SKETCH_COLUMNS]
    aggregates = F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    points = materialize_and_clean_shuffle(
        sketches.groupBy(dedup_keys).agg(*aggregates)
    )
    max_group_size = points.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    tables = SignTables.reaching(recall, threshold, max_group_size / BUCKET_SIZE, seed)
    matches = materialize_and_clean_shuffle(
        _SimilaritySearch(
            points, vectors, tables, threshold, block_size, seed
        ).findings()
    )

    # Exact duplicates inherit all of their point's matches and also match each other.
    match_counts = matches.groupBy(_POINT_KEY).agg(F.sum("links").alias("links"))
    matched_points = points.join(match_counts, _POINT_KEY, "left").select(
        *dedup_keys,
        col("vec_id").alias("first"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    matched_points = materialize_and_clean_shuffle(
        join_table(
            sketches,
            materialize_and_clean_shuffle(matched_points.filter(col("n_links") > 0)),
            dedup_keys,
        )
    )
    edges = matches.select("vec_id", "parent").union(
        matched_points.select("vec_id", "first")
    )
    roots = connected_components(edges.toDF("doc_id", "parent")).toDF(
        "vec_id", "parent"
    )
    keys = df.select([expr.alias(name) for name, expr in key_exprs.items()])
    attributes = (
        join_table(keys, roots, "vec_id")
        .distinct()
        .join(matched_points, _POINT_KEY, "full")
    )

    def build_result(columns: Mapping[str, Column]) -> Column:
        return struct(
            coalesce(columns["n_links"], lit(0)).alias("n_links"),
            coalesce(columns["parent"], key_exprs["vec_id"]).alias("component_id"),
            columns["parent"].isNull().alias("kept"),
        )

    return join_document_attributes(
        df,
        materialize_and_clean_shuffle(
            attributes.select(*_POINT_KEY, "n_links", "parent")
        ),
        build_result,
        key_exprs,
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """LSH search over materialized ``points``, joining their ``vectors`` only when needed."""

    points: DataFrame
    vectors: DataFrame
    tables: SignTables
    threshold: float
    block_size: int
    seed: int

    def findings(self) -> DataFrame:
        """Return rows with a point's partial match count (``links``) and a connected ``parent``."""
        candidates, oversized_dfs = [], []
        for table_ids in batched(range(len(self.tables.masks)), _TABLES_PER_PASS):
            entries = self._entries(self.points, table_ids)
            bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))
            oversized_buckets = materialize_and_clean_shuffle(
                bucket_sizes.filter(col("size") > self.block_size)
            )
            small_bucket_units = assign_single_work_unit(
                join_table(entries, oversized_buckets, "bucket", "left_anti"), "bucket"
            )
            candidates.append(self._suspects(small_bucket_units))
            oversized_dfs += (
                []
                if oversized_buckets.isEmpty()
                else [join_table(entries, oversized_buckets, "bucket")]
            )
        if not oversized_dfs:
            candidates_without_balls = union_all(candidates).withColumn(
                "ball", lit(None).cast("bigint")
            )
            return self._confirmed(candidates_without_balls)

        oversized_entries = materialize_and_clean_shuffle(union_all(oversized_dfs))
        balls = materialize_and_clean_shuffle(self._balls(oversized_entries))
        oversized_entries = join_table(
            oversized_entries, balls.drop("copies"), _POINT_KEY, "left"
        )
        ball_counts = (
            oversized_entries.groupBy("bucket", "ball").count().groupBy("bucket")
        )
        cores = materialize_and_clean_shuffle(
            ball_counts.agg(most_frequent(col("ball"), col("count")).alias("core"))
        )
        units = assign_block_pairs(
            materialize_and_clean_shuffle(
                join_table(oversized_entries, cores, "bucket")
            ),
            "bucket",
            identity=struct(*_POINT_KEY),
            load=lit(1 / self.block_size),
            is_core=coalesce(col("ball") == col("core"), lit(False)),
        )
        candidates = union_all([*candidates, self._suspects(units)])
        candidates_with_balls = join_table(
            candidates, balls.drop("copies"), _POINT_KEY, "left"
        )
        return self._confirmed(candidates_with_balls).unionByName(
            _matches_within_balls(balls)
        )

    def _suspects(self, units: DataFrame) -> DataFrame:
        units = units.select(
            *WORK_UNIT_COLUMNS, "table", *_POINT_KEY, "copies", *SKETCH_COLUMNS
        )
        return materialize_and_clean_shuffle(
            map_units(
                units, _Comparer(self.tables, self.threshold).screen, units.schema
            )
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        comparer = _Comparer(self.tables, self.threshold)
        return map_units(
            self._with_vectors(candidates), comparer.confirm, _MATCH_SCHEMA
        )

    def _entries(self, sketches: DataFrame, table_ids: Sequence[int]) -> DataFrame:
        """Explode each sketch into one row per LSH table and assign its ``bucket``."""
        exploded = sketches.withColumn("table", explode(lit(list(table_ids))))
        return exploded.withColumn(
            "bucket", self.tables.bucket(col("table"), col("group"))
        )

    def _with_vectors(self, df: DataFrame) -> DataFrame:
        point_keys = hint_hash_join(
            materialize_and_clean_shuffle(df.select(_POINT_KEY).distinct())
        )
        vectors = self.vectors.join(point_keys, _POINT_KEY, "left_semi").dropDuplicates(
            _POINT_KEY
        )
        return df.join(vectors.drop("group"), _POINT_KEY)

    def _balls(self, oversized_entries: DataFrame) -> DataFrame:
        """Return the points near an oversized bucket's centre, with that bucket as their ``ball``.

        One near-duplicate group produces many oversized buckets with almost the same centre. Each
        is mapped to the largest bucket its centre hashes to, so the group forms a single ball.
        """
        sampled_points = top_per_group(
            oversized_entries,
            ["bucket"],
            [xxhash64(*_POINT_KEY)],
            _CENTER_SAMPLE_SIZE,
            "rank",
        )
        samples = self._with_vectors(
            materialize_and_clean_shuffle(sampled_points)
        ).groupBy("bucket", "group", "size")
        centres = samples.agg(collect_list("vector").alias("vector"))
        centres = materialize_and_clean_shuffle(
            centres.withColumn("vector", arrow_udf(_medians, "array<double>")("vector"))
        )
        ball_centres = centres.select("bucket", "size", col("vector").alias("centre"))
        probes = centres.select(col("bucket").alias("own"), "group", "vector")
        bucket_to_ball = self._entries(
            _sketch_vectors(probes, self.seed), range(len(self.tables.masks))
        )
        bucket_to_ball = join_table(
            bucket_to_ball, ball_centres.drop("centre"), "bucket"
        ).select("own", "bucket", "size")
        bucket_to_ball = materialize_and_clean_shuffle(
            deduplicate_by_max(bucket_to_ball, ["own"], ["size", "bucket"]).toDF(
                "bucket", "ball", "rank"
            )
        )
        candidates = (
            join_table(oversized_entries, bucket_to_ball, "bucket")
            .select(*_POINT_KEY, "copies", "ball")
            .distinct()
        )
        candidates = join_table(
            self._with_vectors(materialize_and_clean_shuffle(candidates)),
            ball_centres.withColumnRenamed("bucket", "ball"),
            "ball",
        )
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _EPSILON
        members = candidates.filter(
            arrow_udf(_cosines, "double")("vector", "centre") >= min_cosine
        )
        largest_ball = max_by("ball", struct("size", "ball")).alias("ball")
        return members.groupBy(*_POINT_KEY, "copies").agg(largest_ball)


def _matches_within_balls(balls: DataFrame) -> DataFrame:
    """Return match counts and parents within each ball, whose members all match each other."""
    totals = balls.groupBy("ball").agg(
        F.sum("copies").alias("all"), F.min("vec_id").alias("parent")
    )
    match_count = (col("all") - col("copies")).alias("links")
    return join_table(balls, materialize_and_clean_shuffle(totals), "ball").select(
        *_POINT_KEY, match_count, "parent"
    )


@dataclass(frozen=True)
class _Comparer:
    """Executor-side comparisons per work unit: a bucket, or two blocks of an oversized bucket."""

    tables: SignTables
    threshold: float

    def screen(self, batch: pa.RecordBatch, units: list[slice]) -> Batches:
        """Yield the rows whose sketches indicate a possible match within their work unit."""
        is_candidate = np.zeros(len(batch), bool)
        for unit, left, right in self._candidates(batch, units):
            is_candidate[unit][left] = is_candidate[unit][right] = True
        yield batch.filter(is_candidate)

    def confirm(self, batch: pa.RecordBatch, units: list[slice]) -> Batches:
        """Verify candidates by exact cosine similarity, excluding pairs within the same ball."""
        copy_counts = batch["copies"].to_numpy()
        ids = batch["vec_id"].to_numpy()
        balls = batch["ball"].dictionary_encode().indices.fill_null(-1).to_numpy()
        match_counts = np.zeros_like(copy_counts)
        parents = ids.copy()
        for unit, left, right in self._candidates(batch, units):
            vectors = _normalize_vectors(batch["vector"][unit])
            not_same_ball = (balls[unit][left] != balls[unit][right]) | (
                balls[unit][left] < 0
            )
            is_match = not_same_ball & (
                (vectors @ vectors.T)[left, right] >= self.threshold
            )
            left = left[is_match]
            right = right[is_match]
            roots = np.arange(len(vectors))
            np.add.at(match_counts[unit], left, copy_counts[unit][right])
            np.add.at(match_counts[unit], right, copy_counts[unit][left])
            union_components(roots, left, right)
            parents[unit] = ids[unit][roots]
        matched_rows = np.flatnonzero(match_counts)
        yield build_keyed_batch(
            batch.select(_POINT_KEY),
            matched_rows,
            links=match_counts[matched_rows],
            parent=parents[matched_rows],
        )

    def _candidates(
        self, batch: pa.RecordBatch, units: list[slice]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each unit's pairs, if any, with similar sketches that first collide in its table."""
        sketches = np.array([batch[name].to_numpy() for name in SKETCH_COLUMNS]).T
        table_ids, is_left, is_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("table", "is_left", "is_right")
        )
        for unit in (unit for unit in units if unit.stop - unit.start > 1):
            unit_sketches, (left,), (right,) = (
                sketches[unit],
                is_left[unit].nonzero(),
                is_right[unit].nonzero(),
            )
            is_close = self.tables.are_close(unit_sketches[left], unit_sketches[right])
            is_self_join = len(left) + len(right) > len(unit_sketches)
            rows, columns = (
                np.triu(is_close, 1) if is_self_join else is_close
            ).nonzero()
            left, right = left[rows], right[columns]
            if len(
                new_pairs := self.tables.first_meeting_in(
                    table_ids[unit.start], unit_sketches[left] ^ unit_sketches[right]
                )
            ):
                yield unit, left[new_pairs], right[new_pairs]


def _sketch_vectors(df: DataFrame, seed: int) -> DataFrame:
    """Replace each ``vector`` with its sketch, dropping vectors that cannot be normalized."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique():
                dim_batch = batch.filter(pc.equal(dims, dim))
                vectors = _normalize_vectors(dim_batch["vector"])
                valid_rows = np.flatnonzero(np.isfinite(vectors).all(axis=1))
                sketch_words = dict(
                    zip(SKETCH_COLUMNS, compute_sketches(vectors[valid_rows], seed).T)
                )
                yield build_keyed_batch(
                    dim_batch.drop_columns("vector"), valid_rows, **sketch_words
                )

    return df.mapInArrow(
        sketch_batches, f"{df.drop('vector').schema.toDDL()}, {_SKETCH_SCHEMA}"
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize equal-dimension vectors into matrix rows, with NaN for zero or invalid ones."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(vectors), -1)
    with np.errstate(all="ignore"):
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _medians(votes: pa.Array) -> pa.Array:
    medians = [
        np.median(_normalize_vectors(vectors.values), axis=0) for vectors in votes
    ]
    return pa.array(medians, pa.list_(pa.float64()))


def _cosines(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    dims = pc.list_value_length(vectors).to_numpy()
    cosines = np.zeros(len(vectors))
    for dim_mask in (dims == dim for dim in np.unique(dims)):
        products = _normalize_vectors(vectors.filter(dim_mask)) * _normalize_vectors(
            centres.filter(dim_mask)
        )
        cosines[dim_mask] = np.nan_to_num(products.sum(axis=1))
    return pa.array(cosines)
