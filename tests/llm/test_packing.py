"""Test Hilbert curve keys and lossless round trips through sequence packing."""

import random
from collections import defaultdict
from itertools import groupby, product

import numpy as np
import pytest

from decoytrail.frames import create_local_df
from decoytrail.llm.hilbert import hilbert_keys
from decoytrail.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    SYLLABLES,
    corpus,
    encode_reference,
    generate_text,
    unpack_token_ids,
)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def test_packs_every_token_exactly_once_without_gaps(
    spark, as_if_large, tokenizer, tokenization
):
    rng, sequence_length = random.Random(1), 32
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        (2, generate_text(rng, 20_000)),
        *[(3, "repeated row")] * 3,
    ]
    rows += [
        *((n, "one of many copies") for n in range(4, 40)),
        *((n, generate_text(rng, n)) for n in range(40, 90)),
    ]
    packed_df = pack_documents(corpus(spark, rows), tokenization, sequence_length)
    pieces = collect_sorted_pieces(packed_df)
    token_stream = []
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            len(token_stream), sequence_length
        )
        assert piece.start == len(tokens_by_doc[piece.doc_id, piece.lap])
        assert (
            0
            < piece.length
            == len(unpack_token_ids(piece.ids))
            <= sequence_length - piece.offset
        )
        tokens_by_doc[piece.doc_id, piece.lap] += unpack_token_ids(piece.ids)
        token_stream += unpack_token_ids(piece.ids)
    expected = {
        (row[0], rows[:index].count(row)): encode_reference(tokenizer, row[1])
        for index, row in enumerate(rows)
    }
    assert tokens_by_doc == expected
    assert all(
        piece.doc_tokens == len(expected[piece.doc_id, piece.lap]) for piece in pieces
    )
    sort_keys = [(piece.lap, piece.curve_key, piece.doc_id or 0) for piece in pieces]
    assert sort_keys == sorted(sort_keys)

    sequences = (
        assemble_sequences(packed_df, sequence_length, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token_id for row in sequences for token_id in unpack_token_ids(row.ids)
    ] == token_stream + [7] * (-len(token_stream) % sequence_length)
    assert sum(row.n_tokens for row in sequences) == len(token_stream)
    assert (
        collect_sorted_pieces(
            pack_documents(
                corpus(spark, rows[::-1]).repartition(3), tokenization, sequence_length
            )
        )
        == pieces
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, None, 0, n, bytes(4 * n)) for n in (511, 512, 513)]
    pieces_df = create_local_df(
        spark,
        rows,
        "sequence_id BIGINT, doc_id BIGINT, offset BIGINT, length BIGINT, ids BINARY",
    )
    padded_lengths = {
        row.n_tokens: len(unpack_token_ids(row.ids))
        for row in assemble_sequences(pieces_df).collect()
    }
    assert padded_lengths == {511: 1024, 512: 512, 513: 1024}


def test_packs_similar_documents_together(spark, tokenization):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 40
    docs_df = corpus(
        spark,
        [
            (doc_id, generate_text(rng, 300, language))
            for doc_id, language in enumerate(languages)
        ],
    )
    language_runs = list(
        groupby(
            languages[piece.doc_id]
            for piece in collect_sorted_pieces(pack_documents(docs_df, tokenization))
        )
    )
    assert len(language_runs) <= 12


def test_empty_input_returns_no_sequences(spark, tokenization):
    assert assemble_sequences(pack_documents(corpus(spark, []), tokenization)).isEmpty()
