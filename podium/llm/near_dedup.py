"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Each text is a bag of word shingles. A shingle that occurs in df of the N distinct texts has
``idf = 1 + ln((1 + N) / (1 + df))``. Its weight in a text where it occurs tf times is
``tf * min(1, idf / baseline_idf)``, where ``baseline_idf`` is the mean IDF of the text's lowest-IDF
shingles, taking a fraction of them equal to the threshold. This downweights boilerplate relative
to original content, while ensuring that an edit never outweighs even a heavily duplicated text.

Texts whose signatures match in an entire band share an LSH bucket. Two texts in a bucket are
connected by an edge if their weighted Jaccard similarity, computed from the actual weights, meets
the threshold. Clusters are the connected components of this graph.

Buckets are neither capped nor expanded into all pairs. Each member is first compared with one
representative, which resolves a bucket of true duplicates in linear time. Only buckets that still
span multiple clusters are then searched for cross-cluster edges, in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from podium.llm.frequencies import (
    SHARD_BYTES,
    FrequencyLookup,
    deduplicate_texts,
    map_with_frequencies,
)
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    binary_array,
    flatten_binary,
    list_array,
    map_batches,
)
from podium.llm.text import document_key, to_keyed_rows
from podium.llm.weighted_minhash import shingles, compute_signature
from podium.operators.graph import connected_components
from podium.operators.joins import SaltedRows
from podium.sources.scratch import Workspace, stage, workspace

# Shingles unique to one text only contribute to its total weight, so they are not stored.
_VECTOR_SCHEMA = "text_id bigint, total double, shingles binary, weights binary, buckets array<bigint>"
_EDGE_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, two texts right at the threshold share a bucket with probability 0.9996.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    shard_bytes: int = SHARD_BYTES
    tile_bytes: int = 2**20

    def reached(
        self, overlap: np.ndarray, total_a: np.ndarray, total_b: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's weighted Jaccard similarity meets the threshold."""
        return overlap >= (self.threshold - 1e-9) * (total_a + total_b - overlap)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and text ``digest`` for every row.

    ``class_id`` is the cluster's smallest id (nulls last), and that document is kept. Texts are
    tokenized on ASCII whitespace, with A-Z lowercased. Texts that are null or have no words form
    one cluster, and long texts are not truncated. Duplicate rows each count toward ``class_size``
    and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession, "near-dedup") as work:
        texts = deduplicate_texts(docs, work)
        vectors = map_with_frequencies(
            texts,
            work,
            lambda chunk: shingles(chunk, similarity.shingle_words)[:2],
            partial(_compute_weights_and_signatures, similarity, texts.count()),
            _VECTOR_SCHEMA,
            similarity.shard_bytes,
        )
        digests = work.stage(texts.select("text_id", "digest"))
        work.release(texts)
        labelled = work.stage(
            _with_labels(digests, _cluster_vectors(vectors, similarity, work))
        )

        doc_keys = work.stage(docs.select(document_key().alias("key")).select("key.*"))
        members = work.stage(SaltedRows(doc_keys, "digest").join(labelled))
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
        clusters = members.groupBy("label").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("n")
        )
        return stage(
            SaltedRows(members, "label")
            .join(work.stage(clusters))
            .select(
                "doc_id",
                F.col("best.doc_id").alias("class_id"),
                F.col("n").alias("class_size"),
                (sort_key == F.col("best")).alias("kept"),
                "digest",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per cluster that `cluster_near_duplicates` keeps, with all columns."""
    canonical = cluster_near_duplicates(docs, similarity).filter("kept")
    keys = canonical.select(F.struct("doc_id", "digest").alias("key"))
    rows = to_keyed_rows(docs, document_key()).join(
        keys.hint("shuffle_hash"), "key", "left_semi"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


def _compute_weights_and_signatures(
    similarity: SimilarityConfig,
    corpus_size: int,
    texts: pa.RecordBatch,
    frequency: FrequencyLookup,
) -> dict:
    hashes, offsets, term_freqs = shingles(texts["text"], similarity.shingle_words)
    doc_freqs = frequency(hashes)
    weights = _tfidf_weights(
        term_freqs, doc_freqs, offsets, corpus_size, similarity.threshold
    )
    totals = segment_sums(weights, offsets)
    shared_totals = segment_sums(weights * (doc_freqs > 1), offsets)
    # Prune texts that miss the threshold even against a text with exactly their shared shingles.
    is_candidate = similarity.reached(shared_totals, totals, shared_totals)

    num_samples = similarity.bands * similarity.band_samples
    spans = zip(offsets[:-1][is_candidate], offsets[1:][is_candidate])
    signatures = [
        compute_signature(hashes[a:b], weights[a:b], num_samples) for a, b in spans
    ]
    bands = np.array(signatures, np.uint64).reshape(-1, similarity.band_samples)
    buckets = bands.sum(axis=1).view(np.int64)
    is_stored = (doc_freqs > 1) & is_candidate.repeat(np.diff(offsets))
    stored_offsets = lengths_to_offsets(
        segment_sums(is_stored, offsets, np.int64)[is_candidate]
    )
    return {
        "text_id": texts["text_id"].filter(is_candidate),
        "total": totals[is_candidate],
        "shingles": binary_array(hashes[is_stored], 8 * stored_offsets),
        "weights": binary_array(weights[is_stored], 4 * stored_offsets),
        "buckets": list_array(
            buckets, similarity.bands * np.arange(len(stored_offsets))
        ),
    }


def _tfidf_weights(
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    offsets: np.ndarray,
    corpus_size: int,
    fraction: float,
) -> np.ndarray:
    """Compute TF-IDF weights, with IDF normalized per text and capped at 1.

    The baseline is the mean IDF over the lowest-IDF ``fraction`` of the text's shingles.
    """
    idf = 1 + np.log((1 + corpus_size) / (1.0 + doc_freqs))
    lengths = segment_sums(term_freqs, offsets, np.int64)
    sorted_idf = idf.repeat(term_freqs)
    bounds = lengths_to_offsets(lengths)
    for start, end in zip(bounds, bounds[1:]):
        sorted_idf[start:end].sort()
    k = np.maximum(fraction * lengths, 1).astype(np.int64)
    baseline_idf = (
        segment_sums(sorted_idf[concat_ranges(bounds[:-1], k)], lengths_to_offsets(k))
        / k
    )
    return (
        term_freqs
        * np.minimum(idf / baseline_idf[offsets_to_parent_indices(offsets)], 1)
    ).astype(np.float32)


def _cluster_vectors(
    vectors: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return ``text_id`` and cluster ``label`` for every text in ``vectors``."""
    members = vectors.selectExpr(
        "text_id",
        "total",
        "length(shingles) + length(weights) + 8 * size(buckets) AS n_bytes",
        "posexplode(buckets) AS (band, bucket)",
    )
    # The lowest-weight member has the fewest rare shingles, so it is most likely the original.
    representatives = members.groupBy("bucket").agg(
        F.expr("min(struct(total, text_id)).text_id AS b")
    )
    with_representative = SaltedRows(members, "bucket").join(
        work.stage(representatives)
    )
    pairs = work.stage(
        with_representative.selectExpr("text_id AS a", "b").filter("a != b").distinct()
    )
    for side in ("a", "b"):
        vector_cols = (
            f"{name} AS {name}_{side}" for name in ("total", "shingles", "weights")
        )
        pairs = SaltedRows(pairs, side).join(
            vectors.selectExpr(f"text_id AS {side}", *vector_cols)
        )
    edges = work.stage(
        map_batches(pairs, partial(_verify_candidates, similarity), _EDGE_SCHEMA)
    )
    labels = work.stage(connected_components(edges).toDF("text_id", "label"))

    assignments = _assign_tile_pairs(
        work.stage(_with_labels(members, labels)), similarity.tile_bytes, work
    )
    tile_pairs = (
        SaltedRows(assignments, "text_id")
        .join(vectors)
        .groupBy("bucket", "low", "high")
    )
    cross_edges = tile_pairs.applyInArrow(
        lambda table: _find_spanning_edges(similarity, table), _EDGE_SCHEMA
    )
    merged_labels = work.stage(
        connected_components(work.stage(cross_edges)).toDF("label", "merged")
    )
    labelled = SaltedRows(_with_labels(vectors.select("text_id"), labels), "label")
    return labelled.join(merged_labels, "left").selectExpr(
        "text_id", "coalesce(merged, label) AS label"
    )


def _with_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    return texts.join(labels, "text_id", "left").withColumn(
        "label", F.coalesce("label", "text_id")
    )


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> OutputBatches:
    for batch in batches:
        overlaps = np.zeros(len(batch))
        vectors = (
            batch[f"{name}_{side}"] for name in ("shingles", "weights") for side in "ab"
        )
        for row, values in enumerate(zip(*vectors)):
            hashes_a, hashes_b = (
                np.frombuffer(value.as_buffer(), np.uint64) for value in values[:2]
            )
            weights_a, weights_b = (
                np.frombuffer(value.as_buffer(), np.float32) for value in values[2:]
            )
            _, idx_a, idx_b = np.intersect1d(
                hashes_a, hashes_b, assume_unique=True, return_indices=True
            )
            overlaps[row] = np.minimum(weights_a[idx_a], weights_b[idx_b]).sum(
                dtype=np.float64
            )
        is_match = similarity.reached(
            overlaps, *(batch[f"total_{side}"].to_numpy() for side in "ab")
        )
        yield {"a": batch["a"].filter(is_match), "b": batch["b"].filter(is_match)}


def _assign_tile_pairs(
    members: DataFrame, tile_bytes: int, work: Workspace
) -> DataFrame:
    """Assign the members of each unresolved bucket to (``low``, ``high``) tile pairs.

    The bucket's largest cluster occupies the last tiles, which need no comparison with each other.
    """
    cluster_stats = members.groupBy("bucket", "band", "label").agg(
        F.expr("sum(n_bytes) AS size"),
        F.expr("count(*) AS n"),
        F.expr("bit_xor(xxhash64(text_id)) AS ids"),
    )
    bucket_stats = cluster_stats.groupBy("bucket", "band").agg(
        F.expr("count(*) AS classes"),
        F.expr("sum(n) AS n"),
        F.expr("bit_xor(ids) AS ids"),
        F.expr("max(struct(size, label)).label AS largest"),
        F.expr(f"ceil((sum(size) - max(size)) / {tile_bytes}) AS open"),
        F.expr(f"ceil(max(size) / {tile_bytes}) AS closed"),
    )
    # Two-member buckets were already compared. Deduplicate buckets with identical members, keeping
    # the one from the earliest band.
    unresolved = bucket_stats.filter("classes > 1 AND n > 2").groupBy("n", "ids")
    unresolved = unresolved.agg(
        F.expr("min(struct(band, bucket, largest, open, closed)) AS first")
    )
    candidates = SaltedRows(members.drop("band"), "bucket").join(
        work.stage(unresolved.select("first.*"))
    )
    tile_expr = "if(label = largest, open + pmod(hash(text_id), closed), pmod(hash(text_id), open))"
    other_tile_expr = (
        "explode(sequence(0, if(label = largest, open, open + closed) - 1)) AS other"
    )
    assignments = candidates.selectExpr(
        "text_id", "label", "band", "bucket", f"{tile_expr} AS tile", other_tile_expr
    )
    return work.stage(
        assignments.selectExpr(
            "*", "least(tile, other) low", "greatest(tile, other) high"
        )
    )


def _find_spanning_edges(similarity: SimilarityConfig, table: pa.Table) -> pa.Table:
    """Return a spanning forest of the cross-cluster edges within a tile pair."""
    labels, tiles, totals = (
        table[name].to_numpy() for name in ("label", "tile", "total")
    )
    band = table["band"][0].as_py()
    is_single_tile = table["low"][0] == table["high"][0]
    buckets = (
        table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    hashes, offsets = flatten_binary(table["shingles"].combine_chunks())
    codes = (
        pa.array(np.frombuffer(hashes, np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    weights = np.frombuffer(
        flatten_binary(table["weights"].combine_chunks())[0], np.float32
    )
    offsets, lengths, dense_weights = (
        offsets // 8,
        np.diff(offsets) // 8,
        np.zeros(len(codes), np.float32),
    )
    shared_totals = segment_sums(weights * (np.bincount(codes) > 1)[codes], offsets)

    edges = []
    for row in range(len(table)):
        is_eligible = (labels[:row] != labels[row]) & (
            is_single_tile | (tiles[:row] != tiles[row])
        )
        max_overlap = np.minimum(shared_totals[:row], shared_totals[row])
        candidates = np.flatnonzero(
            is_eligible & similarity.reached(max_overlap, totals[:row], totals[row])
        )
        # Skip pairs that share a bucket in an earlier band, since they are compared there.
        candidates = candidates[
            (buckets[candidates, :band] != buckets[row, :band]).all(axis=1)
        ]
        if not len(candidates):
            continue
        row_slice = slice(*offsets[row : row + 2])
        candidate_idx = concat_ranges(offsets[candidates], lengths[candidates])
        dense_weights[codes[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[codes[candidate_idx]], weights[candidate_idx]
        )
        dense_weights[codes[row_slice]] = 0
        overlaps = segment_sums(min_weights, lengths_to_offsets(lengths[candidates]))
        is_match = similarity.reached(overlaps, totals[candidates], totals[row])
        matched_labels = np.unique(labels[candidates[is_match]])
        edges += [(labels[row], label) for label in matched_labels]
        labels = np.where(np.isin(labels, matched_labels), labels[row], labels)
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
