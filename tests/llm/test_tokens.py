"""Test that word-by-word encoding matches the reference tokenizer and that token files round-trip the ids."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from decoytrail.llm import token_files, tokens
from decoytrail.llm.batches import iter_text_slices
from decoytrail.llm.token_files import TokenFile, read_token_files, write_token_files
from decoytrail.llm.tokens import Encoder, Tokenization, vocabulary_path
from tests.llm.corpora import (
    END_ID,
    corpus,
    encode_reference,
    generate_text,
    unpack_token_ids,
)

EDGE_CASE_CHARS = [
    *"  \n\n\t\r\x0b\x1c\x00'.,<#1é×я中あ😀ÿ\u00a0\u0085\u2003\u3000\u0301"
]
EDGE_CASE_CHARS += ["the", "'s", "'ll", "re", "Z", "<|endoftext|>"]


def encode_to_lists(encoder, texts, dtype="<u2"):
    slices = iter_text_slices([pa.array(texts, pa.string())], max_bytes=40_000)
    return [
        np.frombuffer(ids, dtype).tolist()
        for text_slice in slices
        for ids in encoder.encode(text_slice).to_pylist()
    ]


def test_cache_computes_short_keys_once_until_full(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_ENTRIES", 3)
    cache_misses = []
    long_key = b"x" * (tokens.MEMO_KEY_BYTES + 1)

    def repeat_twice(keys):
        cache_misses.append(keys.to_pylist())
        return pa.array([key * 2 for key in cache_misses[-1]], pa.large_binary())

    cache = tokens.BoundedCache(repeat_twice)
    for keys in (
        [b"a", b"", long_key, b"a", long_key],
        [],
        [b"", long_key, b"b", b"a"],
        [b"a"],
    ):
        assert cache(pa.array(keys, pa.large_binary())).to_pylist() == [
            key * 2 for key in keys
        ]
    assert cache_misses == [[b"a", b"", long_key], [], [long_key, b"b"], [b"a"]]


@pytest.mark.parametrize("memo_entries", [8, tokens.MEMO_ENTRIES])
def test_edge_case_texts_match_reference_tokenizer(
    tokenizer, tokenization, monkeypatch, memo_entries
):
    monkeypatch.setattr(tokens, "MEMO_ENTRIES", memo_entries)
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(14)))
            for _ in range(8000)
        ),
        "a" * 30_000,
        "",
    ]
    texts += [
        ("ab" * 9)[:n] + suffix for n in range(12, 19) for suffix in ("", "c", "\x00")
    ] * 20
    assert tokenization.by_words
    assert encode_to_lists(Encoder(tokenization), texts) == [
        encode_reference(tokenizer, text) for text in texts
    ]


def test_slice_of_null_and_empty_texts_encodes_to_end_ids(tokenization):
    assert encode_to_lists(Encoder(tokenization), [None, ""]) == [[END_ID], [END_ID]]


def test_other_tokenizer_type_uses_whole_text_encoding_and_32_bit_ids(vocabulary_dir):
    path = vocabulary_path("word_bpe_49k.json", vocabulary_dir)
    texts = ["Two Words", "word", " ", None]
    tokenization = Tokenization.from_file(path, end_id=70_000)
    expected = [
        encode_reference(Tokenizer.from_file(path), text, 70_000) for text in texts
    ]
    assert encode_to_lists(Encoder(tokenization), texts, "<u4") == expected


@pytest.mark.parametrize("length", [1, 16])
def test_token_files_round_trip_all_documents_in_order(
    spark, as_if_large, tokenizer, tokenization, tmp_path, monkeypatch, length
):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 2000)
    monkeypatch.setattr(token_files, "FILE_SLICES", 3)
    rng = random.Random(2)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "# is the end id #"),
        (2, "twice"),
        (2, "twice"),
    ]
    rows += [
        (3, generate_text(rng, 20_000)),
        *((n, generate_text(rng, rng.randrange(12))) for n in range(4, 60)),
        (2**62, "last"),
    ]
    output_dir = str(tmp_path / "with space")
    manifest_df = write_token_files(
        corpus(spark, rng.sample(rows, len(rows))), output_dir, tokenization, length
    )

    token_stream, expected = [], []
    for doc_id, text in rows:
        expected.append((doc_id, len(token_stream), encode_reference(tokenizer, text)))
        token_stream += expected[-1][2]
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [
        (doc_id, start, unpack_token_ids(ids)) for doc_id, start, ids in stored_rows
    ] == expected

    entries = manifest_df.orderBy("file").collect()
    assert len(entries) > 1 and sum(entry.n_tokens for entry in entries) == len(
        token_stream
    )
    for entry in entries:
        allocated_bytes = pa.total_allocated_bytes()
        token_file = TokenFile(f"{output_dir}/{entry.file}")
        assert len(token_file) == entry.n_sequences == -(-entry.n_tokens // length)
        for sequence_index in (len(token_file) - 1, 0, len(token_file) // 2):
            ids, mask = token_file[sequence_index]
            assert (
                pa.total_allocated_bytes() <= allocated_bytes
                and not ids.flags.writeable
            )
            expected_ids = token_stream[
                entry.first_token : entry.first_token + entry.n_tokens
            ][sequence_index * length :][:length]
            assert ids.tolist() == expected_ids + [0] * (length - len(expected_ids))
            assert mask.to_pylist() == [
                position < len(expected_ids) for position in range(length)
            ]


def test_round_trip_on_session_configured_hadoop_filesystem(
    spark, tokenizer, tokenization, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.corpus.link./mount", tmp_path.as_uri()
    )
    output_dir = "viewfs://corpus/mount/tokens"
    rows = [(1, "one id"), (1, "with two texts"), (2, None)]
    write_token_files(corpus(spark, rows), output_dir, tokenization)
    stored_rows = [
        (doc_id, unpack_token_ids(ids))
        for doc_id, _, ids in read_token_files(spark, output_dir).collect()
    ]
    assert sorted(stored_rows) == sorted(
        (doc_id, encode_reference(tokenizer, text)) for doc_id, text in rows
    )

    next((tmp_path / "tokens").glob("part-*")).unlink()
    with pytest.raises(FileNotFoundError, match="lacks 1"):
        read_token_files(spark, output_dir)


def test_empty_input_writes_no_token_files_and_existing_directory_is_rejected(
    spark, tokenization, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(corpus(spark, []), output_dir, tokenization).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, []), output_dir, tokenization)
