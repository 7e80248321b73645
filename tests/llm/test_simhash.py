"""Test both SimHash variants and both search strategies against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from sluicebox.llm.fingerprints import find_near_fingerprints, with_fingerprint
from sluicebox.llm.hamming import close_in_buckets
from sluicebox.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_components,
    near_duplicate_groups,
)
from sluicebox.llm.queries import near_duplicates
from sluicebox.session import overriding
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_untouched,
    documents,
    generate_text,
    read_stored_documents,
    with_clashing_columns,
)


def reference_simhash(weighted_hashes) -> int:
    """Return the unsigned SimHash fingerprint of (hash, weight) pairs."""
    hashes, weights = np.array(list(weighted_hashes), np.uint64).reshape(-1, 2).T
    return sum(
        1 << b
        for b in range(64)
        if 2 * (weights * (hashes >> b & 1)).sum() > weights.sum()
    )


def shingle_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    return reference_simhash(
        (xxh64_intdigest(shingle.encode(), 42), 1) for shingle in shingles
    )


def hamming_neighbours(fingerprints, radius: int) -> dict[int, list[int]]:
    values = np.unique(fingerprints)
    distances = np.bitwise_count(
        values.view(np.uint64)[:, None] ^ values.view(np.uint64)
    )
    is_neighbour = (distances > 0) & (distances <= radius)
    return {
        int(value): values[mask].tolist()
        for value, mask in zip(values, is_neighbour)
        if mask.any()
    }


def component_roots(adjacency: dict[int, list[int]]) -> dict[int, int]:
    roots = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return roots


def clustered_fingerprints(centres: int, each: int, most_flips: int) -> np.ndarray:
    rng, values = random.Random(5), []
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(centres))]:
        for _ in range(each):
            flipped_bits = rng.sample(range(64), rng.randint(0, most_flips))
            values.append(centre ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(values, np.uint64).view(np.int64))


def fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )


def test_term_fingerprints_match_weighted_reference_simhash(spark):
    texts = [text for text in EDGE_CASE_TEXTS if "İ" not in (text or "")]
    result_df = with_fingerprint(with_clashing_columns(documents(spark, texts)))
    assert_clashing_columns_untouched(result_df)
    for text, fingerprint in result_df.select("text", "fingerprint").collect():
        term_counts = Counter((text or "").lower().encode().split()).items()
        weighted_hashes = [
            (xxh3_64_intdigest(t), n.bit_length() * min(len(t), 12))
            for t, n in term_counts
        ]
        assert fingerprint % 2**64 == reference_simhash(weighted_hashes)


def test_hamming_distance_is_small_for_minor_edit_and_large_for_unrelated_text(spark):
    texts = [
        generate_text(800, 1),
        generate_text(800, 1) + " postscript",
        generate_text(800, 2, "bb"),
    ]
    result = with_fingerprint(documents(spark, texts)).collect()
    original, edited, unrelated = (row.fingerprint for row in result)
    assert (
        ((original ^ edited) % 2**64).bit_count()
        <= 3
        < 15
        < ((original ^ unrelated) % 2**64).bit_count()
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (1, 2), (3, 6), (5, 7)])
def test_block_table_search_matches_brute_force(spark, radius, blocks):
    fingerprints = clustered_fingerprints(centres=20, each=20, most_flips=5)
    source_df = fingerprints_df(spark, fingerprints).union(
        spark.sql("SELECT NULL UNION ALL SELECT 0")
    )
    expected = hamming_neighbours(np.append(fingerprints, 0), radius)
    assert dict(find_near_fingerprints(source_df, radius, blocks).collect()) == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_deletion_variant_components_match_brute_force(spark, distance):
    fingerprints = clustered_fingerprints(centres=40, each=12, most_flips=4)
    components_df = find_fingerprint_components(
        fingerprints_df(spark, fingerprints), distance
    )
    assert dict(components_df.collect()) == component_roots(
        hamming_neighbours(fingerprints, distance)
    )


def test_oversized_bucket_is_split_without_losing_pairs(spark, large_scale):
    fingerprints = clustered_fingerprints(centres=0, each=150, most_flips=4)
    bucket_df = fingerprints_df(spark, fingerprints).withColumn(
        "bucket", lit(0).cast("long")
    )
    matches = close_in_buckets(bucket_df, radius=3, limit=30).collect()
    assert max(len(row.near) for row in matches) < 30
    expected = {
        (src, dst)
        for src, neighbours in hamming_neighbours(fingerprints, 3).items()
        for dst in neighbours
    }
    assert {(src, dst) for src, neighbours in matches for dst in neighbours} == expected


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: shingle_fingerprint(row["text"])
        for doc_id, row in read_stored_documents(corpus).items()
    }
    roots = component_roots(
        hamming_neighbours(np.array(list(fingerprints.values()), np.uint64), 3)
    )
    component_ids = {}
    expected = [
        (
            doc_id,
            f"{value:016x}",
            component_ids.setdefault(roots.get(value, value), doc_id),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert rows(near_duplicates(spark, str(corpus))) == expected


def test_rows_with_duplicate_or_null_ids_are_all_grouped(spark):
    docs_df = documents(
        spark, ["a b", "A  B", "a b", "other", None], ids=[7, None, 7, None, 3]
    )
    groups = rows(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [(None, None), (None, 7), (3, 3), (7, 7), (7, 7)]


def test_variants_are_not_broadcast_even_for_small_input(spark, variant_joins):
    groups_df = near_duplicate_groups(
        documents(
            spark, [generate_text(50, 1), generate_text(50, 2), generate_text(50, 1)]
        )
    )
    assert rows(groups_df, "doc_id", "component_id") == [(0, 0), (1, 1), (2, 0)]
    assert variant_joins == ["SortMergeJoin"]


def test_lookups_above_row_threshold_are_not_broadcast_despite_small_files(
    spark, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    texts = [f"{generate_text(600, 1)} postscript {i}" for i in range(40)]
    with overriding(spark, {"sluicebox.join.broadcast_rows": "0"}):
        groups_df = near_duplicate_groups(documents(spark, texts))
    assert not any(
        "BroadcastExchange" in plan for plan in [*plans, physical_plan(groups_df)]
    )
    fingerprints = [shingle_fingerprint(text) for text in texts]
    roots = component_roots(hamming_neighbours(np.array(fingerprints, np.uint64), 3))
    components = [roots.get(value, value) for value in fingerprints]
    expected = [
        (doc_id, components.index(root)) for doc_id, root in enumerate(components)
    ]
    assert roots and rows(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark, large_scale):
    long_text = generate_text(3000, 1)
    other_text = generate_text(50, 2)
    data = [
        (9, long_text),
        (4, long_text + " more"),
        (4, other_text),
        (None, other_text),
        (None, "alone"),
        (5, None),
    ]
    data += [(6, "")] + [(1, "flood of copies")] * 200
    ids, texts = zip(*data)
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, texts, ids=ids))
    )
    assert_clashing_columns_untouched(deduplicated_df)
    expected = {
        (4, long_text + " more"),
        (4, other_text),
        (None, "alone"),
        (5, None),
        (1, "flood of copies"),
    }
    assert Counter(rows(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_empty_table_has_no_near_fingerprints(spark):
    assert find_near_fingerprints(with_fingerprint(documents(spark, []))).isEmpty()
