import os
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiclean.llm import tokens
from civiclean.llm.cutting_stock import (
    find_best_patterns,
    build_cutting_plan,
    bucket_lengths,
)
from civiclean.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from civiclean.llm.queries import TOKENIZER_FILE
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

HISTOGRAMS = st.dictionaries(
    st.integers(1, 100),
    st.integers(1, 50) | st.integers(1, 10**11),
    min_size=1,
    max_size=30,
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_knapsack_matches_brute_force():
    lengths = np.array([2, 5, 7, 11])
    rng = np.random.default_rng(0)
    feasible = np.array(
        [pattern for pattern in product(range(13), repeat=4) if pattern @ lengths <= 24]
    )
    for prices in rng.uniform(-0.2, 1, (30, 4)) * lengths:
        best_patterns = find_best_patterns(lengths, prices, 24)
        assert (best_patterns @ lengths <= 24).all()
        assert best_patterns @ prices == pytest.approx(
            [(feasible[counts > 0] @ prices).max() for counts in feasible.T]
        )


def test_plan_is_optimal_where_first_fit_decreasing_is_not():
    # On this input, first-fit decreasing needs 11 sequences for every 9 in the optimal plan.
    plan = build_cutting_plan(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 1000, 100
    )
    assert sum(repeats for _, repeats in plan) == 9000


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_has_exactly_one_slot_per_piece(histogram):
    lengths, counts = bucket_lengths(*np.array(sorted(histogram.items())).T, 20)
    assert counts.sum() == sum(histogram.values()) and lengths[-1] == max(histogram)
    plan = build_cutting_plan(lengths, counts, 100)
    assert all(pattern @ lengths <= 100 and repeats > 0 for pattern, repeats in plan)
    assert (sum(pattern * repeats for pattern, repeats in plan) == counts).all()


def test_encoding_by_word_matches_whole_text_encoding(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    word_cache = {}
    word_end_mask = tokens.end_of_word_mask(tokenizer)
    fragments = [*"ab.,.,  \n'sJİΣ1é!\u030c\u00a0\u3000\x1c", "<|endoftext|>", "word"]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        by_word = tokens.encode_by_word(
            tokenizer, word_end_mask, word_cache, pa.array(texts)
        )
        assert all(
            map(
                np.array_equal, by_word, tokens.encode_whole(tokenizer, pa.array(texts))
            )
        )
        assert len(word_cache) <= 20

    assert_encodings_match()


@pytest.mark.parametrize("by_word", [True, False])
def test_documents_round_trip_through_packed_sequences(
    spark, as_if_large, tokenizer_file, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, n) for n in range(150)],
        "a " * 127,
        "a " * 128,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), ["pieces", "length", "ids"]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_file, 1, 128, by_word), 128, classes=60
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 49_407, 128).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.tokens for row in sequences.values()) > 0.99 * 128 * len(sequences)

    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert reconstructed == dict(enumerate(expected_ids))


@pytest.mark.parametrize("words, padded", [(3, 4), (4, 16)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, tokenizer_file, words, padded
):
    pieces_df = tokenize_into_pieces(
        documents(spark, ["a " * words]), tokenizer_file, 1, 16
    )
    ids = np.frombuffer(
        assemble_sequences(pack_pieces(pieces_df, 16), 300, 16).first().ids, "<u4"
    )
    assert ids[words:].tolist() == [1] + [300] * (padded - words - 1)


def test_handles_duplicate_rows_null_ids_and_empty_input(
    spark, tokenizer_file, as_if_large
):
    docs_df = create_literal_df(
        spark,
        [(7, "a b c", None, None, None), (None, "d e f", None, None, None)] * 20,
        DOCUMENT_SCHEMA,
    )
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(docs_df, tokenizer_file, 1, 8), ["offset", "length_class"]
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert_same_rows(
        packed_df.select("sequence_id", "offset"), product(range(20), (0, 4))
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(3), 8), packed_df)
    assert pack_pieces(pieces_df.limit(0), 8).isEmpty()
    with pytest.raises(ValueError, match="lengths"):
        pack_pieces(pieces_df, 3)
