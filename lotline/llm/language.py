"""Compression-based language identification.

A text compresses best with the Zstandard dictionary of its own language. Each dictionary is a
raw-content dictionary built by concatenating short excerpts of labelled documents.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from lotline.llm.frames import text_or_empty, deterministic_uniform, with_struct_fields
from lotline.llm.workers import prepare_workers
from lotline.session import create_small_df

UNDETERMINED = "und"

_EXCERPT_CHARS = 64

# Compress in blocks so that back-references within a long text don't outweigh dictionary matches.
_BLOCK_BYTES = 2048

# Fall back to the thorough pass when the compressed size is small and no language clearly leads.
_SHORT_TEXT_BYTES = 256
_CONFIDENT_MARGIN_BYTES = 16
_FAST_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 4,
    "hash_log": 16,
    "chain_log": 16,
}
_THOROUGH_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTULTRA,
    "min_match": 3,
    "hash_log": 15,
    "chain_log": 16,
    "search_log": 5,
    "target_length": 48,
}

# Sizes are whole bytes, so the thorough pass sums over dictionary slices for finer resolution.
_THOROUGH_SLICES = 4

# Zstandard stores a block uncompressed unless it saves a minimum number of bytes, which makes all
# languages tie on short texts. Appending this padding lets even a short block compress.
_PADDING = bytes(64)

# Digits, punctuation and the type of whitespace carry no language signal.
_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    excerpts_per_language: int = 2048,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from sampled ``text``, with the most common language first.

    Each language uses at most ``excerpts_per_language`` excerpts of 64 characters. Sampling is by
    content hash, so duplicates count once and row order doesn't matter. Languages with few
    documents draw several excerpts from each. Rows with no language or text are ignored. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    text_counts = valid_docs.groupBy("lang").agg(
        approx_count_distinct("text").alias("n_texts")
    )
    count_rows = text_counts.take(max_languages + 1)
    if len(count_rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    # Oversample by 2x to compensate for duplicate excerpts.
    excerpts_per_text = 2 * excerpts_per_language / col("n_texts")
    n_offsets = greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))
    n_draws = least(ceil(excerpts_per_text), ceil(length("text") / _EXCERPT_CHARS))
    excerpts = transform(
        sequence(lit(1), n_draws),
        lambda draw: substring(
            "text",
            (pmod(xxhash64("text", draw), n_offsets) + 1).cast("int"),
            _EXCERPT_CHARS,
        ),
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.hash("excerpt"), "excerpt")
    )
    sample = (
        valid_docs.join(
            broadcast(
                create_small_df(valid_docs.sparkSession, count_rows, text_counts.schema)
            ),
            "lang",
        )
        .filter(deterministic_uniform("text") < excerpts_per_text)
        .select("lang", explode(excerpts).alias("excerpt"))
        .distinct()
        .select("lang", row_number.alias("place"), col("excerpt").cast("binary"))
        .filter(col("place") <= excerpts_per_language)
    )
    excerpts_by_lang = {
        row.lang: []
        for row in sorted(count_rows, key=lambda row: (-row.n_texts, row.lang))
    }
    for language, _, excerpt in sorted(sample.collect()):
        excerpts_by_lang[language].append(
            _normalise_text(excerpt.decode(errors="replace"))
        )
    return {
        language: b"".join(excerpts) for language, excerpts in excerpts_by_lang.items()
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on each document's full ``text``.

    Predicts the language with the smallest compressed size, breaking ties by ``dictionaries``
    order. The score is the relative size reduction over the runner-up, or over compression with no
    dictionary if there is only one language. Scores below ``min_margin`` are rejected, which is
    typical of noise and evenly mixed languages. Null texts and texts with no letters are labelled
    ``und`` with score 0 and rejected, as is every text when ``dictionaries`` is empty.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value)
        for texts in batches:
            predictions = (
                classifier.classify(text.as_py().decode(errors="replace"))
                for text in texts
            )
            rows = [
                (
                    (UNDETERMINED, 0.0, True)
                    if pred is None
                    else (*pred, pred[1] < min_margin)
                )
                for pred in predictions
            ]
            yield pa.array(rows, _PREDICTION_TYPE)

    # Mark the UDF nondeterministic so a downstream filter doesn't compress every text twice.
    return with_struct_fields(
        documents, predict.asNondeterministic()(text_or_empty().cast("binary"))
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._languages = list(dictionaries)
        contents = [dictionaries[language] for language in self._languages]
        if len(contents) == 1:
            contents.append(b"")
        self._quick = [
            _CompressionScorer(content, _FAST_ZSTD_PARAMS, 1) for content in contents
        ]
        self._thorough = [
            _CompressionScorer(content, _THOROUGH_ZSTD_PARAMS, _THOROUGH_SLICES)
            for content in contents
        ]

    def classify(self, text: str) -> tuple[str, float] | None:
        if not self._languages or not any(map(str.isalpha, text)):
            return None
        normalised = _normalise_text(f" {text} ")
        blocks = [
            normalised[i : i + _BLOCK_BYTES]
            for i in range(0, len(normalised), _BLOCK_BYTES)
        ]
        for scorers in (self._quick, self._thorough):
            sizes = [scorer.size(blocks) for scorer in scorers]
            best_idx = min(range(len(self._languages)), key=sizes.__getitem__)
            best_size = sizes.pop(best_idx)
            if (
                best_size >= _SHORT_TEXT_BYTES
                or min(sizes) - best_size >= _CONFIDENT_MARGIN_BYTES
            ):
                break
        return self._languages[best_idx], max(0.0, 1 - best_size / min(sizes))


class _CompressionScorer:
    """Measures the compressed size of a text using one language's dictionary."""

    def __init__(
        self, content: bytes, zstd_params: Mapping[str, int], n_slices: int
    ) -> None:
        bounds = [len(content) * i // n_slices for i in range(n_slices + 1)]
        self._compressors = [
            _build_compressor(content[start:end], zstd_params)
            for start, end in pairwise(bounds)
        ]
        self._overhead = self._total([_PADDING])

    def size(self, blocks: Sequence[bytes]) -> int:
        return max(
            1, self._total([*blocks[:-1], blocks[-1] + _PADDING]) - self._overhead
        )

    def _total(self, blocks: Sequence[bytes]) -> int:
        return sum(
            len(compressor.compress(block))
            for compressor in self._compressors
            for block in blocks
        )


def _build_compressor(
    content: bytes, zstd_params: Mapping[str, int]
) -> zstandard.ZstdCompressor:
    window_log = (len(content) + _BLOCK_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log, **zstd_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalise_text(text: str) -> bytes:
    return (
        text.lower()
        .encode()
        .translate(_WHITESPACE_TABLE, _IGNORED_BYTES)
        .replace(b"  ", b" ")
    )
