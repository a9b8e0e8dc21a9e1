from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    BinTournamentTree,
    assemble_sequences,
    tokenise_and_split,
    pack_pieces,
)
from tallyhouse.llm.tokenising import Encoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose

WORD_TOKENIZER = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZ9 .,'|<>\n\t\x1c\u00a0\u0301\u030c\u0338İΣé中",
    "'s",
    "<|endoftext|>",
    "J",
    "!!",
]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_finds_first_fit_bin(lengths):
    tree = BinTournamentTree(len(lengths), 20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            i for i, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        BinTournamentTree(4, 20).place(21)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_ids_match_tokenizer_on_full_texts(spark, name):
    path = resolve_tokenizer_path(name)
    encoder = Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_token_ids_match()


def test_sequences_are_densely_packed_and_preserve_all_tokens(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    capacity = 512
    rows = [(i, generate_prose(i, 1 + i * 7 % 300)) for i in range(400)]
    rows += [(400, generate_prose(0, 70_000)), *EDGE_CASE_ROWS]
    pieces = tokenise_and_split(
        documents(spark, rows), path, end_id=2, capacity=capacity
    )
    packed = pack_pieces(pieces, capacity, group_pieces=300)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 7, capacity).collect()
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ][: piece.length]
        actual[piece.doc_id, piece.doc_tokens, piece.start, *token_ids.tolist()] += 1

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), capacity):
            expected[
                doc_id, len(token_ids), start, *token_ids[start : start + capacity]
            ] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    assert sum(sequence_lengths.values()) / (capacity * len(sequence_lengths)) > 0.98
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else capacity - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_identical_pieces_are_balanced_across_groups_and_keep_extra_columns(spark):
    pieces = spark.range(600).selectExpr(
        "1L length", "'x' lot", "'y' AS group", "9 AS offset"
    )
    packed = pack_pieces(pieces, capacity=1000, group_pieces=100).collect()
    assert {(row.lot, row.group) for row in packed} == {("x", "y")}
    piece_counts = Counter(row.sequence_id for row in packed)
    assert len(piece_counts) == 6 and max(piece_counts.values()) < 150


def test_handles_null_lengths_and_special_characters_in_column_names(spark):
    rows = [(3, "a", None), (None, "b", 1), (1, None, 2)]
    pieces = spark.createDataFrame(rows, "length long, `source file` string, `a.b` int")
    packed = pack_pieces(pieces, capacity=4)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert set(packed.collect()) == {
        (*rows[0], 0, 0),
        (*rows[1], 0, 4),
        (*rows[2], 0, 3),
    }


def test_empty_input_produces_no_pieces(spark):
    pieces = tokenise_and_split(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    assert pack_pieces(pieces).collect() == []
