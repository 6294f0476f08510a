import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import bpe
from feedlens.llm.corpus import TOKENIZER_FILE, load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted
from tests.support import table

FRAGMENTS = [
    *"aa   \n\t'.0=é語🙂\u00a0\u0085\x1c\u2028",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|endof",
    "ab" * 9,
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE))


def reference_token_ids(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(max_examples=60)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=12,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(library, texts)


def test_repeated_symbols_merge_left_to_right(tokenizer, library):
    texts = [
        symbol * length
        for symbol in ("a", "=", "0", " ", "\n", "ab")
        for length in range(1, 70)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_pretokenization_matches_reference_across_unicode_versions(tokenizer, library):
    # An apostrophe starts a contraction after a letter or digit, but is grouped with any other preceding symbol.
    code_points = [
        *range(0x80, 0x1000),
        *range(0x1000, 0xD800, 11),
        *range(0xE000, 0x40000, 11),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decoding_random_ids_matches_reference_tokenizer(tokenizer, library):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(12))]
        for _ in range(500)
    ]
    decoded = tokenizer.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


def test_edge_case_texts_round_trip(spark, tokenizer, library):
    rows = collect_sorted(
        bpe.decode(bpe.encode(documents(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer)
    )
    assert [row.token_ids for row in rows] == reference_token_ids(
        library, EDGE_CASE_TEXTS
    )
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    encoded = table(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([None, [], [64, None, -5, 99_999, 65]]),
    )
    assert [row.decoded for row in collect_sorted(bpe.decode(encoded, tokenizer))] == [
        "",
        "",
        "ab",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.ByteBpe.from_file(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
