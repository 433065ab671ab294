"""Test that packing preserves all tokens, fills context windows and follows deficit round-robin."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tests.support.brute_force import read_table_rows
from tests.support.frames import collect_rows
from wakeline.llm import packing, queries
from wakeline.llm.tokens import Encoder

EDGE_CASE_FRAGMENTS = [
    *"aAsSJ'.,;!? \n\t\x1c\x85\xa0éÉßΣİ<=1東̸́̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(tokenizer_file, name, by_words):
    tokenizer_json = tokenizer_file.with_stem(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json, 2)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_words == by_words

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        (encoded,) = encoder.encode([pa.array(texts)])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [
            np.frombuffer(ids, "H").tolist() for ids in encoded.to_pylist()
        ] == expected

    assert_token_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=6), st.integers(1, 50))
def test_schedule_matches_simulated_deficit_round_robin(sizes, window):
    deficits = [Fraction(0)] * len(sizes)
    sent = [0] * len(sizes)
    output = []
    while sent != sizes:
        for queue, size in enumerate(sizes):
            deficits[queue] += Fraction(window * size, sum(sizes))
            while deficits[queue] >= 1 and sent[queue] < size:
                output.append((queue, sent[queue]))
                sent[queue], deficits[queue] = sent[queue] + 1, deficits[queue] - 1
    schedule = packing.WeightedRoundRobin(
        np.array(sizes), np.array(sizes, float), window
    )
    assert schedule.locate(*np.transpose(output))[0].tolist() == list(range(sum(sizes)))


def test_chunks_cover_documents_and_sequences_preserve_source_mixture(
    spark, recorded, ids_of
):
    tokens = {row[0]: ids_of(row[1]) for row in read_table_rows(recorded, "documents")}
    chunks = queries.packed_pieces(spark, recorded).collect()
    packed_counts, position, mixtures = Counter(), 0, defaultdict(Counter)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        ids = tokens[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens[chunk.doc_id]),
        )
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 4096)
        assert 0 < chunk.length <= 4096 - chunk.offset
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
        mixtures[chunk.sequence_id][chunk.source] += chunk.length

    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    totals = sum(mixtures.values(), Counter())
    for mixture in list(mixtures.values())[:-1]:
        errors = sorted(
            abs(mixture[source] - 4096 * total / position)
            for source, total in totals.items()
        )
        assert errors[-2] <= 1 and errors[-1] <= len(totals)


def test_edge_case_rows_round_trip_through_packed_sequences(
    any_scale, tokenizer_file, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    input_df = make_documents_df(any_scale, edge_case_rows()).repartition(3)
    chunks_df = packing.pack_documents(input_df, tokenizer_file, 2, window=1000)
    sequences = collect_rows(
        packing.assemble_sequences(chunks_df, 1000, pad_id=7).orderBy("sequence_id")
    )
    stream = np.frombuffer(b"".join(ids for *_, ids in sequences), "<u4").tolist()

    queues = defaultdict(list)
    for chunk in chunks_df.orderBy("sequence_id", "offset").drop("ids").collect():
        position = chunk.sequence_id * 1000 + chunk.offset
        if chunk.start == 0:
            queues[chunk.source].append([chunk.doc_id])
        queues[chunk.source][-1] += stream[position : position + chunk.length]
    restored = Counter(
        tuple(document) for queue in queues.values() for document in queue
    )
    assert restored == Counter(
        (doc_id, *ids_of(text)) for doc_id, text, _ in edge_case_rows()
    )
    assert set(stream[sum(length for _, length, *_ in sequences) :]) == {7}


def test_custom_weights_apply_until_source_is_exhausted(spark, tokenizer_file):
    rows = [(n, "a " * 99, "abc"[n % 3]) for n in range(30)]
    weights = {"a": 2, "b": 1, "c": 1, "absent": 4}
    chunks_df = packing.pack_documents(
        make_documents_df(spark, rows), tokenizer_file, 2, 100, weights
    )
    token_counts_df = (
        chunks_df.groupBy("sequence_id").pivot("source", list("abc")).sum("length")
    )
    mixtures = [row[1:] for row in sorted(collect_rows(token_counts_df))]
    assert mixtures == [(50, 25, 25)] * 20 + [(None, 50, 50)] * 10


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a " * 7, None)], [(8, 32)])]
)
def test_empty_input_and_power_of_two_length_are_not_padded(
    spark, tokenizer_file, rows, expected
):
    chunks_df = packing.pack_documents(
        make_documents_df(spark, rows), tokenizer_file, 2
    )
    assert (
        collect_rows(
            packing.assemble_sequences(chunks_df).selectExpr("length", "len(ids)")
        )
        == expected
    )


def test_rejects_zero_weight_to_prevent_token_loss(spark, tokenizer_file):
    with pytest.raises(ValueError):
        packing.pack_documents(
            make_documents_df(spark, [(1, random_text(1, 5), "a")]),
            tokenizer_file,
            2,
            9,
            {"a": 0},
        )
