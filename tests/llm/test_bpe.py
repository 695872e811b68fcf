"""Tests comparing the streaming BPE encoder and decoder with the ``tokenizers`` library."""

import json
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flightlens.llm.bpe import (
    Encoder,
    StreamDecoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    resolve_tokenizer_path,
)
from flightlens.llm.merge_transducer import MergeTransducer, required_lookahead
from flightlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def loaded(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    return (
        Encoder(tokenizer_json),
        Vocabulary(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
    )


def unpack_token_ids(values):
    return [np.frombuffer(value, "<u4").tolist() for value in values]


def edge_case_texts():
    rng = random.Random(4)
    parts = [
        *"  \n\t\r.,'!<>|sStaéÉßΣ1٣  \u0085\x1ć̸",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        generate_prose(1, 3_000),
        "<|ENDOFTEXT|>",
        " " * 3_000,
        "ab" * 2_000 + "!" * 999,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3_000)]
    texts += [
        "".join(rng.choices("etaoinshr", k=rng.randint(300, 1_500))) for _ in range(30)
    ]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    return texts + [
        " ".join(f"a{chr(cp)}1" for cp in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]


@parametrize_tokenizers
def test_encode_and_decode_match_reference_tokenizer(name):
    (encoder, vocabulary, reference), texts = loaded(name), edge_case_texts()
    expected = [
        encoding.ids
        for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    for text, ids, expected_ids in zip(
        texts,
        unpack_token_ids(encoder.encode(pa.array(texts)).to_pylist()),
        expected,
        strict=True,
    ):
        assert ids == expected_ids, ascii(text[:200])
        assert vocabulary.decode(np.array(ids, np.uint32)) == reference.decode(
            ids, skip_special_tokens=False
        )


def apply_merges_sequentially(symbols, merges):
    for left, right, merged_id in merges:
        merged = []
        for symbol in symbols:
            merged[-1:] = (
                [merged_id]
                if merged[-1:] == [left] and symbol == right
                else [*merged[-1:], symbol]
            )
        symbols = merged
    return symbols


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [0, 1, 2]
    merges = []
    for merged_id in range(256, 256 + rng.randint(1, 12)):
        unused_pairs = [
            pair
            for pair in product(tokens[:6], repeat=2)
            if pair not in [merge[:2] for merge in merges]
        ]
        merges.append((*rng.choice(unused_pairs), merged_id))
        tokens.append(merged_id)
    transducer = MergeTransducer(merges, range(256), range(256))
    pieces = [rng.choices(range(3), k=rng.randint(0, 150)) for _ in range(60)]
    encoded = unpack_token_ids(
        transducer.encode(pa.array(map(bytes, pieces))).to_pylist()
    )
    assert encoded == [apply_merges_sequentially(piece, merges) for piece in pieces]


def test_required_lookahead_equals_merge_chain_length():
    # With a trailing 5, the bytes 1 2 3 4 merge in pairs starting at the second byte; otherwise at the first.
    assert required_lookahead([(4, 5, 300), (3, 4, 301), (2, 3, 302), (1, 2, 303)]) == 4
    assert required_lookahead([(1, 2, 303), (2, 3, 302), (3, 4, 301), (4, 5, 300)]) == 1
    with pytest.raises(ValueError, match="precedes"):
        required_lookahead([(300, 1, 301), (1, 2, 300)])


def test_long_piece_is_streamed_one_window_at_a_time():
    transducer = loaded(WORD_TOKENIZER)[0].transducer
    chunk_sizes = [
        len(ids)
        for _, ids in transducer.stream(
            pa.array([generate_prose(3, 2_000).replace(" ", "")])
        )
    ]
    assert len(chunk_sizes) > 20 and max(chunk_sizes) <= transducer.window < 1_000


def test_decoder_buffers_incomplete_characters_and_replaces_invalid_bytes():
    _, vocabulary, reference = loaded(BYTE_TOKENIZER)
    rng = random.Random(1)
    for ids in [
        reference.encode("né 🙂 漢").ids,
        *[[*rng.choices(range(256), k=12), 99_999] for _ in range(200)],
    ]:
        decoder = StreamDecoder(vocabulary)
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == reference.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_pre_tokenizer():
    spec = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="pre-tokenizer"):
        Encoder(json.dumps(spec))


def test_byte_level_tokens_round_trip_through_spark(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(9, 100_000)]),
        (None, "one"),
        (None, "one"),
    ]
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids")
    decoded_df = decode_ids(encode_texts(docs_df, path), path, into="again")
    assert [(row.doc_id, row.again, row.id) for row in decoded_df.collect()] == [
        (n, t or "", "mine") for n, t in rows
    ]
    assert [row.again for row in decoded_df.filter("text IS NULL").collect()] == [""]
    assert decoded_df.filter("doc_id < 0").collect() == []
