"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so documents that share a fingerprint add no cost to the search.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcover.functions.naming import aliased_exprs
from pedalcover.llm.hamming import BITS, find_spanning_edges
from pedalcover.llm.rows import KEY, keyed_texts, row_key, join_keep_flags
from pedalcover.operators.graph import connected_components
from pedalcover.operators.joins import lookup_join
from pedalcover.operators.staging import stage_table

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word n-grams
    with A-Z lowercased, joined by a single space; every occurrence counts. Text with fewer than
    `shingle_words` words forms one shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_majority_bits(content: bytes | None) -> np.ndarray:
        words = (content or b"").lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        votes = np.zeros(BITS, np.int64)
        for hashes in batched(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(seed)),
            _SHINGLES_PER_BATCH,
        ):
            bit_counts = (
                np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
                .reshape(-1, BITS)
                .sum(0, np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(hashes)
        return votes > 0

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [compute_majority_bits(content.as_py()) for content in texts], np.bool_
        )
        return pa.array(np.packbits(bits).view(">i8").astype(np.int64))

    return fingerprint_udf(text.cast("binary"))


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add fingerprint, component_id and kept to each document.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`.
    component_id is the smallest id in the connected component, and kept flags its one retained row.

    Null and empty texts have fingerprint 0 and are linked as usual. Long texts are not truncated.
    Null ids sort last. If rows tie on the smallest id, including duplicate rows, exactly one is kept.
    Empty input returns an empty result. Input columns are preserved unless a result column has the
    same name.
    """
    fingerprint = simhash(F.col("text"), shingle_words, seed).alias("fingerprint")
    hashed_docs = keyed_texts(docs, id_column, text_column).select(*KEY, fingerprint)
    fingerprints = stage_table(
        hashed_docs.groupBy(*KEY, "fingerprint").agg(*aliased_exprs(copies="count(*)"))
    )
    distinct_fingerprints = stage_table(fingerprints.select("fingerprint").distinct())
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    members = lookup_join(
        fingerprints, components, {"fingerprint": "node"}, ["component"], "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))

    canonical_docs = members.groupBy("component").agg(
        *aliased_exprs(
            keeper="min(struct(doc_id IS NULL, doc_id, variant))", size="count(*)"
        )
    )
    keep_flags = lookup_join(
        members, canonical_docs.filter("size > 1"), ["component"], ["keeper"], "left"
    ).select(
        *KEY,
        "copies",
        "fingerprint",
        *aliased_exprs(
            component_id="if(keeper IS NULL, doc_id, keeper.doc_id)",
            kept="keeper IS NULL OR keeper.doc_id <=> doc_id AND keeper.variant = variant",
        ),
    )
    return join_keep_flags(docs, row_key(id_column, text_column), keep_flags)
