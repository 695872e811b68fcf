"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library."""

import codecs
import json
import os
from functools import lru_cache
from itertools import chain, count
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from flightlens.functions.values import named
from flightlens.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    iter_chunks,
    concat_binary_segments,
    lengths_to_offsets,
)
from flightlens.llm.frames import text_or_empty
from flightlens.llm.merge_transducer import TOKEN_TYPE, MergeTransducer
from flightlens.llm.tasks import CHUNK_BYTES, map_values
from flightlens.llm.words import is_space
from flightlens.sources import files

# Each distinct word is encoded once per chunk, so larger chunks save work but use more memory.
ENCODING_CHUNK_BYTES = 2_300_000
DECODING_BLOCK_TOKENS = 8_192

# The two published pre-tokenization patterns. Neither produces a piece with whitespace after non-whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and other bytes to characters starting at U+0100.
_PLACEHOLDER_CHARS = map(chr, count(0x100))
_BYTE_TO_CHAR = [
    chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(_PLACEHOLDER_CHARS)
    for byte in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match (pre_tokenizer or {}).get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_LEVEL_PATTERN
        ):
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {pre_tokenizer}")


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe pre-tokenization boundaries, returning the segments and each text's segment offset.

    Splits occur where whitespace follows non-whitespace, and where a comma or period follows a letter.
    """
    data, text_offsets = get_byte_buffers(texts)
    is_whitespace = is_space(data)
    is_punct = (data == ord(",")) | (data == ord("."))
    is_letter = (data | 0x20) - ord("a") < 26
    splits = (
        np.flatnonzero(
            (is_whitespace[1:] & ~is_whitespace[:-1]) | (is_punct[1:] & is_letter[:-1])
        )
        + 1
    )
    splits = splits[
        ~np.isin(
            data[splits - 2].astype(np.int32) << 8 | data[splits - 1],
            _UNICODE_SPACE_SUFFIXES,
        )
    ]
    splits = np.insert(splits, np.searchsorted(splits, text_offsets), text_offsets)
    return to_binary_array(data, splits), np.searchsorted(splits, text_offsets)


class Encoder:
    """Encodes text to token ids using the BPE tokenizer defined in a ``tokenizer.json``. Adds no special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported += [
            token["content"].isalpha() or regex.search(r"[\s,.]", token["content"])
            for token in added_tokens
        ]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError(
                "Only plain byte-level BPE with literal special tokens is supported."
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            [vocab[char] for char in _BYTE_TO_CHAR],
            [vocab[char + suffix] for char in _BYTE_TO_CHAR],
        )
        self._pattern = regex.compile(_get_split_pattern(spec["pre_tokenizer"]))
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._specials = (
            regex.compile(r"(\L<names>)", names=list(self._special_ids))
            if added_tokens
            else None
        )
        spec_without_model = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        normalized_letters = (
            letter for letter in _LATIN_LETTERS if self._normalize(letter) == letter
        )
        self._bare_word = f"^ ?[{''.join(normalized_letters)}]+$"

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian unsigned 32-bit integers."""
        segments, offsets = _split_segments(texts)
        segments = segments.dictionary_encode()
        distinct_segments = segments.dictionary.cast(pa.large_string())
        # Fast path: most segments are single words that need no further normalization or pre-tokenization.
        is_word = pc.match_substring_regex(distinct_segments, self._bare_word).to_numpy(
            zero_copy_only=False
        )
        words = distinct_segments.filter(is_word)
        encoded_words = self._transduce(
            words if self._pattern.match(" ") else pc.ascii_ltrim_whitespace(words)
        )
        encoded_others = self._encode_segments(
            distinct_segments.filter(~is_word).to_pylist()
        )
        indices = (
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )
        return concat_binary_segments(
            pa.concat_arrays([encoded_words, encoded_others])
            .take(indices)
            .take(segments.indices),
            offsets,
        )

    def _transduce(self, pieces: pa.Array) -> pa.Array:
        encoded = map(self.transducer.encode, iter_chunks(pieces, CHUNK_BYTES))
        return pa.concat_arrays([pa.array([], pa.large_binary()), *encoded])

    def _pieces(self, text: str) -> list[str]:
        text = self._normalize(text)
        if text.isascii() or text.isprintable():
            return self._pattern.findall(text)
        # Regex engines disagree on recently added Unicode letters, so fall back to the library's pre-tokenizer.
        return [
            _token_to_bytes(piece).decode() for piece, _ in self._pre_tokenize(text)
        ]

    def _encode_plain(self, texts: list[str]) -> pa.Array:
        pieces_by_text = list(map(self._pieces, texts))
        pieces = pa.array(list(chain.from_iterable(pieces_by_text)), pa.large_string())
        return concat_binary_segments(
            self._transduce(pieces), lengths_to_offsets(list(map(len, pieces_by_text)))
        )

    def _encode_segments(self, segments: list[str]) -> pa.Array:
        if not (self._specials and self._specials.search("".join(segments))):
            return self._encode_plain(segments)
        parts_by_segment = list(map(self._specials.split, segments))
        parts = list(chain.from_iterable(parts_by_segment))
        ids = [
            (
                np.array(self._special_ids[part], TOKEN_TYPE).tobytes()
                if part in self._special_ids
                else plain_ids
            )
            for part, plain_ids in zip(parts, self._encode_plain(parts).to_pylist())
        ]
        return concat_binary_segments(
            pa.array(ids, pa.large_binary()),
            lengths_to_offsets(list(map(len, parts_by_segment))),
        )


class Vocabulary:
    """Maps token ids to bytes. If the tokenizer has no decoder, the raw token strings are joined with spaces."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"This decoder is not supported: {spec['decoder']}")
        self.separator, to_bytes = (
            (b"", _token_to_bytes) if spec["decoder"] else (b" ", str.encode)
        )
        vocab = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        bytes_by_id = {
            token_id: self.separator + to_bytes(token)
            for token, token_id in vocab.items()
        }
        self.token_bytes = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids to text."""
        decoder = StreamDecoder(self)
        step = DECODING_BLOCK_TOKENS
        return (
            "".join([decoder.feed(ids[i : i + step]) for i in range(0, len(ids), step)])
            + decoder.finish()
        )


class StreamDecoder:
    """Decodes token ids incrementally, buffering up to three bytes of an incomplete UTF-8 character.

    Unknown ids are skipped, and invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = vocabulary.token_bytes
        self._to_skip = len(vocabulary.separator)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return any completed characters."""
        data, _ = get_byte_buffers(
            self._token_bytes.take(ids[ids < len(self._token_bytes)])
        )
        if len(data):
            data, self._to_skip = data[self._to_skip :], 0
        return self._characters.decode(data.tobytes())

    def finish(self) -> str:
        """Flush any buffered bytes at the end of the sequence."""
        return self._characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def _get_cached_codec(
    kind: type[Encoder | Vocabulary], definition: str
) -> Encoder | Vocabulary:
    """Return a codec, cached per worker so that its lookup tables are reused across tasks."""
    return kind(definition)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return f"{tokenizer_dir}/{name}"


def _broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition. A path without a scheme is local to the driver; executors do not need it."""
    if not urlsplit(path).scheme:
        path = f"file://{Path(path).absolute()}"
    files.require_path(spark, path, "tokenizer")
    return spark.sparkContext.broadcast(files.read_text(spark, path))


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add or replace the column ``into`` with each text's token ids, packed as little-endian unsigned 32-bit integers.

    Null text is treated as empty and yields no ids. Special tokens in the text map to their ids. Each row is encoded
    independently, with no truncation, padding or shuffle.
    """
    spark = docs.sparkSession
    valid_text = make_valid_utf8(text_or_empty(text_col))
    definition = _broadcast_definition(spark, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return _get_cached_codec(Encoder, definition.value).encode(texts)

    return docs.withColumn(
        into, map_values(spark, encode, valid_text, "binary", ENCODING_CHUNK_BYTES)
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", into: str = "text"
) -> DataFrame:
    """Add or replace the column ``into`` with the decoded text, including special tokens. Null decodes to ``""``."""
    spark = df.sparkSession
    definition = _broadcast_definition(spark, tokenizer_path)

    def decode(sequences: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(sequences)
        ids_by_row = np.split(
            data.view(TOKEN_TYPE), offsets[1:-1] // TOKEN_TYPE.itemsize
        )
        return pa.array(
            map(_get_cached_codec(Vocabulary, definition.value).decode, ids_by_row),
            pa.string(),
        )

    return df.withColumn(
        into, map_values(spark, decode, coalesce(named(ids_col), lit(b"")), "string")
    )
