"""Group near-duplicates by SimHash fingerprint, using meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``r`` have a midpoint at most half as far from each. Every
distinct fingerprint therefore emits all variants within half the radius, and one shuffle groups the
fingerprints that share a variant. Fingerprints are deduplicated first, so the number of rows per
variant is bounded by the size of the Hamming ball: 65 at the default radius.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.batches import iter_chunks, sizes_to_offsets, concat_ranges
from cohortspark.llm.components import find_component_roots
from cohortspark.llm.frames import (
    ROW_KEY_SCHEMA,
    LookupTable,
    to_keyed_texts,
    row_key,
    materialize,
)
from cohortspark.llm.words import Texts

HASH_SEED = 42
# Beyond this radius a fingerprint has over 40,000 variants.
MAX_DISTANCE = 4


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row of ``docs`` (doc_id, text).

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set
    in over half the XXH64 hashes of the ``shingle``-word shingles, so a tie gives 0. A shorter text
    is one shingle. Fingerprints within Hamming distance ``max_distance`` are linked, and
    ``component_id`` is the smallest id in the connected component.

    Null text or text without words has fingerprint 0 and is linked as usual. Null ids sort last;
    a group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    groups = _assign_groups(docs, shingle, max_distance)
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Identical rows are kept once."""
    canonical_keys = (
        _assign_groups(docs, shingle, max_distance)
        .filter("key = leader.key")
        .select("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``fingerprint``, ``hub``) between near-duplicate fingerprints.

    The edges give the same connected components as linking all pairs within ``max_distance``.
    ``fingerprints`` must be distinct. Fingerprints that share a variant are linked to one hub
    rather than pairwise. With an odd radius, the hub must be within the smaller half-radius of
    the variant.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, got {max_distance}"
        )
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    bit_flips = [
        bits
        for size in range(outer_radius + 1)
        for bits in combinations(range(64), size)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    # Repartition explicitly: Spark sizes tasks by input and does not account for the explode.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    fingerprint = F.col("fingerprint")
    exploded = fingerprints.repartition(num_partitions).withColumn(
        "mask", F.explode(F.lit(masks))
    )
    variants = exploded.select(
        fingerprint, fingerprint.bitwiseXOR(F.col("mask")).alias("variant")
    )
    is_hub_candidate = (
        F.bit_count(fingerprint.bitwiseXOR(F.col("variant"))) <= inner_radius
    )
    hub = F.min(F.when(is_hub_candidate, fingerprint)).over(
        Window.partitionBy("variant")
    )
    pairs = (
        variants.select(fingerprint, hub.alias("hub"))
        .filter("fingerprint != hub")
        .distinct()
    )
    return pairs.filter(
        F.bit_count(fingerprint.bitwiseXOR(F.col("hub"))) <= max_distance
    )


def _assign_groups(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Return each row's key, id, fingerprint and ``leader`` (its group's canonical key and id)."""
    if shingle < 1:
        raise ValueError(f"shingle must be at least 1, got {shingle}")
    doc_id = F.col("rest.doc_id").cast("long").alias("doc_id")
    texts = to_keyed_texts(docs).select("key", doc_id, "text")
    schema = f"key {ROW_KEY_SCHEMA}, doc_id long, fingerprint long"
    fingerprints = materialize(
        texts.mapInArrow(partial(_add_fingerprints, shingle), schema), "simhashes"
    ).frame

    roots = find_component_roots(
        find_hamming_ball_edges(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    with_roots = LookupTable(roots, ["node"], "roots").attach(
        fingerprints, ["key"], on=["fingerprint"]
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "groups"
    ).frame
    canonical_rows = (
        with_roots.groupBy("root")
        .agg(
            F.min(F.struct("key", "doc_id")).alias("leader"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
        .drop("members")
    )
    grouped = LookupTable(canonical_rows, ["root"], "leaders").attach(
        with_roots, ["key"]
    )
    return grouped.withColumn("leader", F.coalesce("leader", F.struct("key", "doc_id")))


def _add_fingerprints(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, limit=1 << 20):
        hashes, counts = _hash_shingles(Texts.of(chunk["text"]).lower(), shingle)
        fingerprints = pa.array(_majority_bits(hashes, counts))
        yield chunk.drop_columns("text").append_column("fingerprint", fingerprints)


def _hash_shingles(texts: Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    words = texts.words()
    widths = np.minimum(words.counts, shingle)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first[:-1], counts)
    sizes = np.repeat(widths, counts)
    shingles = chain.from_iterable(_iter_shingle_bytes(words.values(), starts, sizes))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def _iter_shingle_bytes(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray, batch_size: int = 4096
) -> Iterator[np.ndarray]:
    """Yield space-joined shingles in batches small enough to fit in the CPU cache."""
    space = pa.scalar(b" ", words.type)
    for offset in range(0, len(starts), batch_size):
        batch_slice = slice(offset, offset + batch_size)
        shingle_words = words.take(
            concat_ranges(starts[batch_slice], sizes[batch_slice])
        )
        shingles = pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes[batch_slice]), shingle_words
        )
        yield pc.binary_join(shingles, space).to_numpy(zero_copy_only=False)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Take a bitwise majority vote per text, deriving bit counts from per-byte histograms."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view(np.int64)
