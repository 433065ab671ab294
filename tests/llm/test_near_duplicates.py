"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    min_reachable_ids,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support.frames import assert_same_rows, collect_rows
from wakeline.llm.minhash import (
    NUM_PERMUTATIONS,
    SKETCH_BITS,
    Similarity,
    pairwise_hamming_distances,
)
from wakeline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text, _ in rows]
    eligible_indices = [
        i for i, row in enumerate(rows) if shingle_sets[i] and row[0] is not None
    ]
    pairs = [
        (a, b)
        for a, b in combinations(eligible_indices, 2)
        if 100 * (overlap := len(shingle_sets[a] & shingle_sets[b]))
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    group_ids = min_reachable_ids([row[0] for row in rows], pairs)
    return [
        (row[0], len(shingle_set), group_id, row[0] == group_id)
        for row, shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    ]


def test_groups_match_brute_force_for_clusters_chains_and_edge_cases(any_scale):
    rng, texts = random.Random(3), []
    for variant in range(150):
        words = random_words(variant % 2, 100)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(0, 100, 5)] = "edit"
        texts.append(" ".join(words))
    texts += [
        " ".join(random_words("chain", 900)[i : i + 100]) for i in range(0, 800, 10)
    ]
    texts += [
        f"{random_text('shared', 80)} {random_text(-n, 12)}" for n in range(5, 60)
    ]
    texts += [
        random_text("tie", 11),
        random_text("tie", 9),
        random_text("miss", 101),
        random_text("miss", 80),
    ]
    ids = rng.sample(range(1000), len(texts))
    rows = [(doc_id, text, "a") for doc_id, text in zip(ids, texts)] + edge_case_rows()
    groups_df = near_duplicate_groups(
        make_documents_df(any_scale, rows), Similarity(shingle_words=2)
    )
    assert_same_rows(groups_df, brute_force_groups(rows, 2))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = random_text("base", 200)
    duplicates = [(n, f"{base_text} {n}", "a") for n in range(5, 3000)]
    input_df = make_documents_df(spark, duplicates + edge_case_rows())
    expected = [
        duplicates[0],
        *dict.fromkeys(row for row in edge_case_rows() if row[0] != 9005),
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows([row[:3] for row in collect_rows(deduplicated_df)], expected)


def test_empty_input_returns_no_groups(spark):
    assert not collect_rows(near_duplicate_groups(make_documents_df(spark, [])))


@pytest.mark.parametrize("kept_words", [800, 950])
def test_odd_sketches_accurately_estimate_high_jaccard_similarity(spark, kept_words):
    rows = [
        (n, random_text(n // 2, [1000, kept_words][n % 2]), "a") for n in range(200)
    ]
    sketches_df = make_documents_df(spark, rows).select(
        "doc_id", Similarity(1).signature("text").sketch
    )
    sketches = np.array([sketch for _, sketch in sorted(collect_rows(sketches_df))])
    distances = np.diag(
        pairwise_hamming_distances(sketches[::2].copy(), sketches[1::2].copy())
    )
    estimates = 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        1 - 2.0 * distances / SKETCH_BITS
    )

    similarity = kept_words / 1000
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert (
        estimates.std()
        < 1.4 * (similarity * (1 - similarity) / NUM_PERMUTATIONS) ** 0.5
    )
    assert distances.max() <= Similarity().sketch_limit()
