"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from hirelens.llm import simhash
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import assert_rows_equal, create_df


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: set[int]) -> dict[int, frozenset]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = ["a b", "A\tB", "a b c d", "É b", "é b", "w " * 70_000]
    for _ in range(4):
        words = random_text(rng, 500).split()
        for _ in range(15):
            words[rng.randrange(500)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents(100), (None, "")]


def test_groups_match_brute_force(spark, rows, plans):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components({fp for _, fp in doc_fingerprints})
    assert any((a ^ b).bit_count() > 2 for a in components for b in components[a])

    def get_min_doc_id(fp: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fp] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    docs = documents(spark, rows)
    assert_rows_equal(simhash.near_duplicate_groups(docs), expected)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    retained = [
        (row["doc_id"], fingerprint(row["text"])) for row in deduplicated_df.collect()
    ]
    assert sorted(min(components[fp]) for _, fp in retained) == sorted(
        map(min, {*components.values()})
    )
    assert all(doc_id == get_min_doc_id(fp) for doc_id, fp in retained)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(2, 256), (2, 8), (3, 64), (0, 256)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    bit_masks = [1 << bit for bit in (0, 1, 5, 6, 10, 11, 15, 20, 25, 62)] + [-1 << 63]
    fingerprints = {sum(rng.sample(bit_masks, rng.randrange(8))) for _ in range(300)}
    expected = [
        (low, high)
        for low, high in combinations(sorted(fingerprints), 2)
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    ]
    df = create_df(spark, zip(fingerprints), "fingerprint long")
    assert_rows_equal(
        simhash.find_near_duplicate_pairs(df, max_distance, crowd), expected
    )
