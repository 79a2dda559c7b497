"""Tests that cached encoding matches the ``tokenizers`` library."""

import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm import tokens
from tests.llm.corpus import generate_text

PIECES = st.sampled_from(
    [" ", "\n", "\t", "\u00a0", "\u0301", "Σ", "'s", "<|endoftext|>", ". "]
)
LATIN = st.text(st.characters(max_codepoint=0x24F, categories=["L"]), max_size=6)
PUNCTUATION = st.text(string.punctuation, max_size=3)
TEXTS = st.lists(PIECES | LATIN | PUNCTUATION | st.text(max_size=6)).map("".join)


def read_tokenizer_definition(name="word_bpe_49k.json"):
    return Path(tokens.resolve_tokenizer_path(name)).read_text("utf-8")


def encode_to_lists(encoder, texts):
    batch = encoder.encode(pa.array(texts, pa.binary()))
    return [np.frombuffer(ids, "<u4").tolist() for ids in batch.to_pylist()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    definition = read_tokenizer_definition(name)
    encoder = tokens.Encoder(definition)
    reference = tokenizers.Tokenizer.from_str(definition)

    @given(st.lists(TEXTS, min_size=1, max_size=3))
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_to_lists(encoder, texts) == expected

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(monkeypatch, plain_ids):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 40)
    encoder = tokens.Encoder(read_tokenizer_definition())
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]
        assert 0 < len(encoder._words) <= 40


def test_handles_empty_blank_and_invalid_utf8_batches(plain_ids):
    encoder = tokens.Encoder(read_tokenizer_definition())
    assert encode_to_lists(encoder, []) == []
    assert encode_to_lists(encoder, ["", " \n "]) == [[], []]
    # The first value is intentionally invalid UTF-8.
    malformed_batch = [b"Caf\xc3 au \xfflait.", b"sound"]
    assert encode_to_lists(encoder, malformed_batch) == [
        plain_ids(text.decode(errors="replace")) for text in malformed_batch
    ]


def test_encodes_every_ascii_character_adjacent_to_words(plain_ids):
    texts = [f"Ab{c} {c}Ab A{c}b Ab{c}{c}. Ab.{c} É{c}" for c in map(chr, range(128))]
    assert encode_to_lists(tokens.Encoder(read_tokenizer_definition()), texts) == list(
        map(plain_ids, texts)
    )
