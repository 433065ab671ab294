"""Test spaced-seed overlap detection against a brute-force comparison of all alignments."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    random_words,
)
from tests.support.frames import assert_same_rows, make_df, collect_rows
from wakeline.llm import decontamination
from wakeline.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(doc_text, item_text):
    """Return the first and last matching word positions and the highest per-window match count.

    Only windows that meet the match threshold are considered. Return None if there are none.
    """
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    matches_by_offset = defaultdict(set)
    item_vocab = set(item_words)
    for doc_pos, word in enumerate(doc_words):
        for item_pos in range(len(item_words)) if word in item_vocab else ():
            if item_words[item_pos] == word:
                matches_by_offset[doc_pos - item_pos].add(doc_pos)
    windows = [
        matches & set(range(start, start + 13))
        for matches in matches_by_offset.values()
        for start in matches
    ]
    qualifying = [
        window for window in windows if len(window) >= max(7, min(11, len(item_words)))
    ]
    if qualifying:
        return (
            min(map(min, qualifying)),
            max(map(max, qualifying)),
            max(map(len, qualifying)),
        )


def test_overlaps_with_substitutions_match_brute_force(any_scale):
    rng, rows = random.Random(1), edge_case_rows()
    items = [
        (n, random_text(n, length)) for n, length in enumerate([40, 25, 13, 9, 7, 6])
    ]
    for doc_id in range(300):
        passage, substitution_rate = rng.choice(items)[1].split(), rng.choice(
            [0, 0.1, 0.2, 0.3]
        )
        passage = [
            "other" if rng.random() < substitution_rate else word for word in passage
        ]
        filler = random_words(-doc_id - 1, rng.choice([0, 1, 20]))
        text = rng.choice([" ", ", ", " — ", "\n"]).join(filler + passage + filler)
        rows.append((doc_id, rng.choice([text, text.upper()]), "a"))
    suffix = " ".join(random_words("long", 120_000)[-15:])
    items += [
        (None, random_text("no id", 30)),
        (7, None),
        (8, ""),
        (9, suffix),
        items[0],
    ]
    items += [(10, random_text("twice", 20))]

    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, text, _ in rows
        for item_id, item_text in items
        if (overlap := brute_force_overlap(text, item_text))
    }
    assert 100 < len(expected) < 250 and {row[-1] for row in expected} >= {
        7,
        9,
        11,
        12,
        13,
    }
    input_dfs = make_documents_df(any_scale, rows), make_df(
        any_scale, BENCHMARK_SCHEMA, items
    )
    assert_same_rows(find_benchmark_overlaps(*input_dfs), expected)


def test_seed_join_spreads_skewed_key_across_partitions(at_scale):
    doc_seeds_df = at_scale.range(2000, numPartitions=1).selectExpr(
        "id AS key", "1L AS seed"
    )
    benchmark_seeds_df = at_scale.range(2).selectExpr("1L AS seed", "id AS item_id")
    joined_df = decontamination._join_seeds(doc_seeds_df, benchmark_seeds_df, count=2)
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 / 3


def test_overlaps_do_not_span_document_boundaries(spark):
    item_words = random_words(1, 16)
    input_df = make_documents_df(
        spark, [(1, " ".join(item_words[:8]), "a"), (2, " ".join(item_words[8:]), "a")]
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    assert not collect_rows(find_benchmark_overlaps(input_df.coalesce(1), benchmark_df))


def test_drops_rows_by_text_despite_null_or_duplicate_ids(spark):
    leaked_texts = [random_text("no id", 30), random_text("one id", 30)]
    input_df = make_documents_df(spark, edge_case_rows())
    filtered_df = drop_contaminated(
        input_df, make_df(spark, BENCHMARK_SCHEMA, enumerate(leaked_texts))
    )
    assert filtered_df.columns == input_df.columns
    assert_same_rows(
        filtered_df,
        [row for row in collect_rows(input_df) if row[1] not in leaked_texts],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, random_text(1, 20))]), (edge_case_rows()[:9], [])]
)
def test_empty_input_returns_no_overlaps(spark, rows, items):
    assert not collect_rows(
        find_benchmark_overlaps(
            make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
        )
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss substitutions"):
        SeedFamily(masks=("1111111", "1110010111"))
