import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from addonkeys.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack,
    pack_documents,
)
from addonkeys.llm.tokens import TextEncoder, WordEncoder
from tests.llm.corpus import documents, generate_text
from tests.support import as_multiset, physical_plan


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_document(doc_id, length):
    return Piece(doc_id, length, 0, np.arange(length, dtype="<u4").tobytes())


def filled(window):
    return sum(piece.length for piece in window)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_path()).read_text("utf-8")
    return WordEncoder(tokenizer_json), TextEncoder(tokenizer_json)


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"aΣİe\u0301 \n\x0b\x1c\xa0\0.,1😀", "'s", "<|endoftext|>"]
            )
        ).map("".join)
    )
)
def test_word_and_text_encoders_produce_same_token_ids(encoders, texts):
    by_word, by_text = (
        list(encoder.encode(pa.array(texts, pa.string()))) for encoder in encoders
    )
    assert by_word == by_text


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    windows, level_counts = OpenWindows(12), Counter()
    for length in lengths:
        candidate_levels = [
            level
            for level in sorted([0, *level_counts], reverse=True)
            if level + length <= 12
        ]
        outcomes = [
            level_counts - Counter([level]) + Counter([level + length]) - Counter([12])
            for level in candidate_levels
        ]
        level_counts = min(
            outcomes, key=lambda counts: sum(n * n for n in counts.values())
        )
        windows.place(make_document(0, length))
    assert Counter(map(filled, windows.take_all())) == level_counts


@given(
    st.lists(st.integers(1, 40), max_size=60), st.booleans(), st.sampled_from([3, 100])
)
def test_each_token_is_packed_exactly_once(lengths, top_up, max_open):
    sequences = list(
        pack(
            [make_document(*pair) for pair in enumerate(lengths)], 16, top_up, max_open
        )
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    packed_tokens = [
        (piece.doc_id, int(token))
        for piece in pieces
        for token in np.frombuffer(piece.ids, "<u4")
    ]
    assert sorted(packed_tokens) == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    assert all(0 < filled(sequence) <= 16 for sequence in sequences)
    if not top_up:
        assert len(pieces) == sum(-(-length // 16) for length in lengths)
    elif max_open == 100:
        assert len(sequences) == -(-sum(lengths) // 16)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trips_tokenized_documents(spark, name, by_word):
    rng = random.Random(0)
    records = [(i, generate_text(i, rng.randint(1, 80))) for i in range(300)]
    records += [
        (300, None),
        (301, ""),
        (302, generate_text(0, 20_000)),
        (None, "no id"),
        (303, "twice"),
        (303, "twice"),
    ]
    packed_df = pack_documents(
        documents(spark, records),
        tokenizer_path(name),
        2,
        capacity=256,
        by_word=by_word,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    pieces = packed_df.collect()
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in records
    ]
    assert as_multiset(
        [
            (doc_id, len(ids), *token)
            for doc_id, ids in encoded
            for token in enumerate(ids)
        ]
    ) == as_multiset(
        [
            (p.doc_id, p.doc_tokens, *token)
            for p in pieces
            for token in enumerate(np.frombuffer(p.ids, "<u4"), p.start)
        ]
    )
    offsets_by_sequence = defaultdict(list)
    for piece in pieces:
        offsets_by_sequence[piece.sequence_id, piece.padding].extend(
            range(piece.offset, piece.offset + piece.length)
        )
    for (_, padding), offsets in offsets_by_sequence.items():
        assert sorted(offsets) == list(range(len(offsets)))
        assert padding == (0 if len(offsets).bit_count() == 1 else 256 - len(offsets))
    assert sum(len(offsets) < 256 for offsets in offsets_by_sequence.values()) <= 3


@pytest.mark.parametrize(
    "n_documents, expected", [(3, [2, 2, 2, 700, 700, 700]), (4, [2, 2, 2, 2])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, n_documents, expected
):
    packed_df = pack_documents(
        documents(spark, [(1, "")] * n_documents, 1), tokenizer_path(), 2, capacity=6
    )
    [sequence] = assemble_sequences(packed_df, pad_id=700).collect()
    assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.piece_lengths) == (
        expected,
        [1] * n_documents,
    )


def test_packing_avoids_shuffle_and_handles_empty_input(spark):
    packed_df = pack_documents(
        spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_path(), 2
    )
    assert "Exchange" not in physical_plan(packed_df)
    assert packed_df.isEmpty()
