"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can slice,
concatenate and checksum them without unpacking.
"""

import os
import re
import string
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lotline.llm.frames import text_or_empty
from lotline.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")

# Together these limits keep a worker's word cache at about 40 MB.
_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 40
_CACHE_CHUNKS = 256
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# If this text gives the same ids whether encoded whole or word by word, the tokenizer discards
# whitespace and never merges tokens across it.
_PROBE_TEXT = " of the  New\tYork\r\n\n1 2 . . it 's\x0b\x0ca "

# Added tokens of this form, such as <s> or [CLS], cannot span words or occur inside plain words.
_BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[]\S+")

_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Tokenizer:
    """A broadcast tokenizer, so executors need no access to its file. Adds no special tokens."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        self._definition = spark.sparkContext.broadcast(Path(path).read_text("utf-8"))

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose word cache is reused across tasks."""
        return _get_encoder(self._definition.value)

    def ids(self, text: Column | str, eos_id: int) -> Column:
        """Encode each text without truncation and append ``eos_id``. Null is treated as empty."""
        eos_bytes = _pack_ids([eos_id])

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pc.binary_join_element_wise(
                self.encoder().encode(texts), eos_bytes, b""
            )

        # Mark the UDF nondeterministic so the optimiser does not duplicate it in inferred filters.
        return token_ids.asNondeterministic()(text_or_empty(text).cast("binary"))


class Encoder:
    """Produces the same ids as the underlying tokenizer, but calls it only for uncached words.

    This is several times faster. Tokenizers that preserve whitespace encode whole texts instead.
    """

    def __init__(self, definition: str) -> None:
        self._library = tokenizer = tokenizers.Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        text_ids, *word_ids = (
            _encode_text(tokenizer, text)
            for text in [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        is_cacheable = text_ids == b"".join(word_ids) and all(
            map(_BRACKETED_TOKEN_PATTERN.fullmatch, added_tokens)
        )
        self._words = (
            _WordCache(tokenizer, added_tokens)
            if is_cacheable and tokenizer.pre_tokenizer
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text. Inputs must be non-null UTF-8 binary values."""
        texts = _decode_utf8(texts)
        if self._words is None:
            return pa.array(
                [_encode_text(self._library, text.as_py()) for text in texts],
                pa.binary(),
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._words.ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


class _WordCache:
    """A lazily populated cache from words to packed token ids.

    Normalisation and pre-tokenisation dominate the tokenizer's run time. Their effect on each Latin
    letter and trailing punctuation mark is precomputed, so a plain word goes directly to the model.
    Its variants share one entry regardless of trailing punctuation and, if uncased, capitalisation.
    """

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, added_tokens: list[str]
    ) -> None:
        self._library = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._known = _CACHE_SCHEMA.empty_table()
        pieces_by_letter = {letter: self._pieces(letter) for letter in _LATIN_LETTERS}
        normalised_letters = {
            letter: pieces[0]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
            and self._pieces(f"a{letter * 99}a") == [f"a{pieces[0] * 99}a"]
        }
        self._letters = frozenset(normalised_letters)
        self._spellings = str.maketrans(normalised_letters)
        self._ignores_case = self._pieces(string.ascii_uppercase) == [
            string.ascii_lowercase
        ]
        punctuation = set(string.punctuation).difference(*added_tokens)
        self._closers = "".join(
            char for char in punctuation if self._pieces(f"a{char}") == ["a", char]
        )

    def __len__(self) -> int:
        return len(self._known)

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word."""
        suffixes = pc.utf8_ltrim(words, "".join(self._letters))
        is_plain_word = pc.equal(pc.ascii_ltrim(suffixes, self._closers), "")
        stems = pc.ascii_rtrim(words, self._closers)
        stems = pc.if_else(
            is_plain_word, pc.ascii_lower(stems) if self._ignores_case else stems, words
        )
        parts = pa.concat_arrays(
            [stems, pc.if_else(is_plain_word, suffixes, "")]
        ).dictionary_encode()
        ids = self._looked_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _looked_up(self, distinct_words: pa.Array) -> pa.Array:
        """Look up a batch in one scan, so no index is needed, then encode and cache the misses."""
        batch_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = pa.array(
            map(self._worked_out, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(batch_indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table([new_words, new_ids], schema=_CACHE_SCHEMA))
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _worked_out(self, word: str) -> bytes:
        if word and self._letters.issuperset(word):
            return _pack_ids(
                [token.id for token in self._tokenize(word.translate(self._spellings))]
            )
        return _encode_text(self._library, word)

    def _remember(self, entries: pa.Table) -> None:
        entries = entries.filter(
            pc.less_equal(pc.binary_length(entries["word"]), _MAX_CACHED_WORD_BYTES)
        )
        # Frequent words tend to be cached early, so evict the newest entries.
        retained = (
            self._known
            if len(self) < _CACHED_WORDS
            else self._known[: 3 * _CACHED_WORDS // 4]
        )
        cache = pa.concat_tables([retained, entries])[:_CACHED_WORDS]
        self._known = (
            cache.combine_chunks()
            if cache["word"].num_chunks > _CACHE_CHUNKS
            else cache
        )

    def _pieces(self, text: str) -> list[str]:
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.as_py().decode(errors="replace") for text in texts], pa.string()
        )


def _encode_text(tokenizer: tokenizers.Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
