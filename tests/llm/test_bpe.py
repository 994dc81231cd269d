"""Test byte-pair encoding against a naive reference implementation and the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from zoneflow.llm.bpe import BytePairCodec, decode, encode, encode_and_decode
from zoneflow.llm.merges import MergeTable
from zoneflow.llm.queries import bpe_round_trip_digests, read_corpus_table
from zoneflow.llm.words import lengths_to_offsets

FRAGMENTS = [
    *"aAzéÉßİıŉΣς9²½ \n\x1c\x85 ́ '.<|",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "ing",
    "中",
]


def assert_matches_tokenizer(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(row, skip_special_tokens=False) for row in expected
    ]


@pytest.mark.parametrize("words_at_once", [1, 1000])
def test_merge_table_applies_leftmost_lowest_rank_merge_first(words_at_once):
    rng, merges = random.Random(1), {}
    while len(merges) < 30:
        merges.setdefault(
            (rng.randrange(3 + len(merges) // 3), rng.randrange(3 + len(merges) // 3)),
            3 + len(merges),
        )

    def naive_merge(word):
        while candidates := [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(word))
            if pair in merges
        ]:
            merged_id, index = min(candidates)
            word = [*word[:index], merged_id, *word[index + 2 :]]
        return word

    words = [
        rng.choices(range(3), k=length)
        for length in [*range(70)] * 5 + [*range(8)] * 20
    ] + [[0] * 129] * 30
    merge_table = MergeTable(
        np.array([(*pair, merged_id) for pair, merged_id in merges.items()])
    )
    for batch_start in range(0, len(words), words_at_once):
        batch = words[batch_start : batch_start + words_at_once]
        ids, offsets = merge_table.apply(
            np.array(sum(batch, [])), lengths_to_offsets(list(map(len, batch)))
        )
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(naive_merge, batch)
        )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_codec_matches_tokenizer_on_arbitrary_text(codec, tokenizer, texts):
    assert_matches_tokenizer(codec, tokenizer, texts)


def test_codec_matches_tokenizer_on_latin_characters_and_long_word(codec, tokenizer):
    texts = [
        f"{char} a{char}{char}B 1{char}. !{char}" for char in map(chr, range(0x250))
    ]
    assert_matches_tokenizer(codec, tokenizer, [*texts, "thermal" * 20_000])


def test_byte_level_vocabulary_round_trips_losslessly(tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    codec = BytePairCodec.load(path)
    texts = [*filter(None, EDGE_CASE_TEXTS), "".join(FRAGMENTS), ""]
    assert_matches_tokenizer(codec, Tokenizer.from_file(path), texts)
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts


def test_rejects_unsupported_pre_tokenizer(tokenizer_dir):
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(json.dumps({**spec, "pre_tokenizer": {"type": "Whitespace"}}))


def test_handles_edge_case_texts_and_preserves_other_columns(spark, codec, tokenizer):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "decoded", "other"
    )
    result = decode(encode(df, codec), codec)
    assert_columns_preserved(result, "other")
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    expected_rows = [
        (doc_id, ids, tokenizer.decode(ids)) for doc_id, ids in enumerate(expected_ids)
    ]
    assert collect_sorted_rows(result, "doc_id", "ids", "decoded") == expected_rows
    assert (
        collect_sorted_rows(encode_and_decode(df, codec), "doc_id", "ids", "decoded")
        == expected_rows
    )
    assert decode(encode(df.limit(0), codec), codec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, codec):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([None, 0, -1, codec.size, 1],)]
    )
    assert collect_sorted_rows(decode(df, codec), "decoded") == [("",), ("",), ('! "',)]


def test_round_trip_digests_match_tokenizer_on_sample_documents(
    spark, tokenizer, small_tables
):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = [
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert collect_sorted_rows(bpe_round_trip_digests(spark, small_tables)) == expected
