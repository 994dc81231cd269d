"""Byte-pair encoding and decoding of whole texts, using the vocabulary from a ``tokenizers`` JSON file.

The file's normalizer and pre-tokenizer split a text into pre-tokens; :mod:`zoneflow.llm.merges` converts them to ids.
Words are deduplicated within each slice of texts, so a frequent word is encoded once. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from zoneflow.llm.merges import MergeTable
from zoneflow.llm.tasks import (
    list_array,
    sliced_udf,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from zoneflow.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Larger than other slice sizes, because the fraction of distinct words decreases as a slice grows.
ENCODING_SLICE_SIZE = 4 << 20

# Normalizer and pre-tokenizer pattern for vocabularies with an end-of-word suffix. No pre-token spans whitespace.
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Plain words take the vectorized path. They contain only visible Latin characters, which are already in NFC, excluding
# the apostrophe and the dotted capital I, which lowercases to two characters.
_NON_PLAIN_CHAR_PATTERN = r"[^!-~\x{A1}-\x{17F}]|['\x{130}]"
_DIGIT_CATEGORY = 2
_CHAR_CATEGORIES = np.array(
    [
        {"L": 1, "N": _DIGIT_CATEGORY}.get(category(chr(code_point))[0], 0)
        for code_point in range(0x180)
    ],
    np.uint8,
)


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if printable, else the next code point from U+0100."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class BytePairCodec:
    """A byte-level BPE vocabulary and its merges, small enough to serialize with every task."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        model, alphabet = spec["model"], _byte_alphabet()
        vocab = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in chain(vocab.items(), self.special_ids.items())
        }
        self.size = max(id_to_token) + 1

        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(self.size)]
        )
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet],
            np.int32,
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]).reshape(
                -1, 3
            )
        )
        self._decodes_bytes = spec["decoder"] is not None

        spec_without_vocab = {
            **spec,
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._by_words = _encodes_words_independently(spec)

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        """Load a tokenizer file on the driver. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not self._by_words:
            return self._encode_any(texts)
        words = split_words(texts)
        needs_fallback = pc.match_substring_regex(
            words.distinct,
            "|".join([_NON_PLAIN_CHAR_PATTERN, *map(re.escape, self.special_ids)]),
        )
        plain_ids = self._encode_plain(words.distinct.filter(pc.invert(needs_fallback)))
        ids = pa.concat_arrays(
            [plain_ids, self._encode_any(words.distinct.filter(needs_fallback))]
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                needs_fallback,
                len(plain_ids) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            ).astype(np.int32)
            - 1
        )
        return _gather_and_concat(ids, indices.take(words.codes), words.bounds)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in bulk. Pre-tokens are single digits, runs of letters or runs of other characters."""
        data, offsets = get_string_buffers(pc.utf8_lower(words))
        code_points = data.astype(np.uint16)
        lead_indices = np.flatnonzero(data >= 0xC0)
        code_points[lead_indices] = code_points[lead_indices + 1] = (
            code_points[lead_indices] & 0x1F
        ) << 6 | code_points[lead_indices + 1] & 0x3F
        categories = _CHAR_CATEGORIES.take(code_points)
        is_boundary = np.append(
            (categories != np.roll(categories, 1)) | (categories == _DIGIT_CATEGORY),
            True,
        )
        is_boundary[lead_indices + 1] = False
        is_boundary[offsets] = True
        pretoken_offsets = np.flatnonzero(is_boundary)
        pretokens = to_binary_array(data, pretoken_offsets).dictionary_encode()
        return _gather_and_concat(
            self._merged(pretokens.dictionary),
            pretokens.indices.to_numpy(),
            np.searchsorted(pretoken_offsets, offsets),
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        """Encode arbitrary texts, splitting them one at a time with the tokenizer's normalizer and pre-tokenizer."""
        pretoken_to_code: dict[str | bytes, int] = {
            token: code for code, token in enumerate(self.special_ids)
        }
        pretokenized = map(self._pieces, texts.to_pylist())
        codes = [
            [
                pretoken_to_code.setdefault(pretoken, len(pretoken_to_code))
                for pretoken in pretokens
            ]
            for pretokens in pretokenized
        ]
        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [
                special_ids,
                self._merged(
                    pa.array(list(pretoken_to_code)[len(special_ids) :], pa.binary())
                ),
            ]
        )
        return _gather_and_concat(
            ids,
            np.fromiter(chain.from_iterable(codes), np.int32),
            lengths_to_offsets(list(map(len, codes))),
        )

    def _pieces(self, text: str) -> list[str | bytes]:
        """Split a text into special tokens (``str``) and the pre-tokens between them (``bytes``)."""
        pretokens = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                pretokens.append(segment)
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                pretokens += [
                    bytes(map(self._byte_of.get, pretoken))
                    for pretoken, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pretokens

    def _merged(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(pretokens)
        symbols = self._inner_ids.take(data)
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        return list_array(*self._merges.apply(symbols, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. If the tokenizer file has no decoder, tokens are joined with spaces."""
        flat_ids = ids.flatten()
        tokens = self._tokens.take(
            pc.if_else(
                pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size)),
                flat_ids,
                None,
            )
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        known_tokens = list_array(
            tokens.drop_null(), offsets - np.searchsorted(unknown_indices, offsets)
        )
        if not self._decodes_bytes:
            return pc.binary_join(known_tokens, " ")
        char_to_byte = str.maketrans(self._byte_of)
        byte_strings = (
            chars.translate(char_to_byte).encode("latin-1")
            for chars in pc.binary_join(known_tokens, "").to_pylist()
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )


def _get_pretokenizers(spec: dict) -> list[dict]:
    pretokenizer = spec["pre_tokenizer"] or {"type": None}
    return pretokenizer.get("pretokenizers", [pretokenizer])


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = all(
        step["type"] == "ByteLevel"
        for step in (_get_pretokenizers(spec)[-1], spec["decoder"])
        if step
    )
    if model["type"] != "BPE" or any(unsupported_options) or not is_byte_level:
        raise ValueError(
            "Only plain byte-level BPE vocabularies with literal special tokens are supported"
        )


def _encodes_words_independently(spec: dict) -> bool:
    """Return whether a text's encoding is guaranteed to equal the concatenated encodings of its words."""
    *split_steps, byte_level_step = _get_pretokenizers(spec)
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZER_STEPS
        and split_steps
        == [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKENIZER_PATTERN},
                "behavior": "Removed",
                "invert": True,
            }
        ]
        and not (byte_level_step["add_prefix_space"] or byte_level_step["use_regex"])
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each segment delimited by ``offsets``."""
    gathered = lists.take(indices)
    return list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def encode(
    documents_df: DataFrame,
    codec: BytePairCodec,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add a column with the token ids of each full text. Special tokens in the text are recognized; none are added.

    Null or empty text yields an empty array. All rows are preserved, including duplicates, and empty input yields empty
    output. Other columns pass through, except that an existing ``output_column`` is overwritten.
    """
    return documents_df.withColumn(
        output_column,
        sliced_udf(codec.encode, "array<int>", ENCODING_SLICE_SIZE)(
            sanitize_text(text_column)
        ),
    )


def decode(
    encoded_df: DataFrame,
    codec: BytePairCodec,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    Null and unknown ids are skipped, and a null or empty array yields an empty string. Rows and other columns are
    handled as in :func:`encode`.
    """
    return encoded_df.withColumn(
        output_column, sliced_udf(codec.decode, "string")(col(ids_column))
    )


def encode_and_decode(
    documents_df: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Add the ``ids`` from :func:`encode` and their ``decoded`` text, using one Python worker per task, not two."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return struct_array(ids=ids, decoded=codec.decode(ids))

    round_trip_udf = sliced_udf(
        round_trip, "ids array<int>, decoded string", ENCODING_SLICE_SIZE
    )
    return with_struct_fields(documents_df, round_trip_udf(sanitize_text(text_column)))
