"""Test token counts from the compiled transducers against the ``tokenizers`` library."""

import json
import os
import random
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelens.llm import queries
from hirelens.llm.token_counts import (
    BpeMerger,
    TokenCounter,
    count_tokens,
    parse_bpe_definition,
)
from tests.llm.corpus import documents, edge_case_documents
from tests.support import assert_rows_equal, read_parquet_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TOKENIZER_RULES = parse_bpe_definition(
    json.loads(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))
)
TOKEN_COUNTER = TokenCounter(*TOKENIZER_RULES)


def reference_token_counts(texts: list[str]) -> list[int]:
    return [
        len(encoded)
        for encoded in REFERENCE_TOKENIZER.encode_batch(texts, add_special_tokens=False)
    ]


def assert_counts_match_reference(texts: list[str]) -> None:
    assert TOKEN_COUNTER.count(
        [text.encode() for text in texts]
    ).tolist() == reference_token_counts(texts)


def test_random_mixes_of_pretokenizer_character_classes():
    rng = random.Random(1)
    fragments = [
        *"'''   strevlmdxS\n\t\r1²!.é中\0\x1c\x85\u00a0",
        "<|endoftext|>",
        "the",
        "aaaa",
        "--",
    ]
    assert_counts_match_reference(
        ["".join(rng.choices(fragments, k=n % 20)) for n in range(20_000)]
    )


def test_characters_across_unicode_range():
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code < 0xE000
    ]
    assert_counts_match_reference(
        [f"a{char}'s 1{char}  {char}." for char in characters]
    )


def test_long_pretokens():
    rng = random.Random(2)
    long_word = "".join(rng.choices("erst", k=20_000))
    assert_counts_match_reference(["=" * 5001, " " * 999, "ab" * 4000, long_word])


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_texts_match_reference(texts):
    assert_counts_match_reference(texts)


def test_state_cache_eviction_preserves_counts():
    words = ["internationalisation", " counterrevolutionaries", "ooooooooooooo"]
    small_cache_merger = BpeMerger(TOKENIZER_RULES[0], most_states=3)
    assert [
        small_cache_merger.count(word.encode()) for word in words
    ] == reference_token_counts(words)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        parse_bpe_definition(
            json.loads(
                (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
            )
        )


def test_edge_case_documents(spark):
    rows = [*edge_case_documents(0), (99, "word " * 1_000_000)]
    texts = [text or "" for _, text in rows]
    byte_lengths = (len(text.encode()) for text in texts)
    expected = zip(
        (doc_id for doc_id, _ in rows), byte_lengths, reference_token_counts(texts)
    )
    assert_rows_equal(count_tokens(documents(spark, rows), TOKENIZER_PATH), expected)


def test_generated_documents(spark, small_dir):
    rows = read_parquet_rows(small_dir, "documents")
    counts = reference_token_counts([row["text"] for row in rows])
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 1024)
        for row, n in zip(rows, counts)
    ]
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)
