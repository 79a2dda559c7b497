"""Domain classifier that estimates the probability of a document belonging to each domain.

The model is a softmax regression on token presence, token frequency, length and lexical diversity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from lotline.llm.frames import text_or_empty, with_struct_fields
from lotline.llm.tokens import ID_TYPE, Encoder, Tokenizer
from lotline.operators.ranking import first_per_key

_LENGTH_BINS = 32
_VARIETY_BINS = 32
_PRESENCE_WEIGHT = 0.1
_EPOCHS = 4
_LEARNING_RATE = 0.5
_SMOOTHING = 5


@dataclass(frozen=True)
class DomainClassifier:
    """Linear model with one weight per feature and domain, bounded in size by the vocabulary."""

    tokenizer: Tokenizer
    domains: tuple[str, ...]
    weights: np.ndarray

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``posteriors`` (in ``domains`` order), computed on the full text.

        Null text is treated as empty and has no tokens. Posteriors are empty without any domains.
        """
        tokenizer = self.tokenizer
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        result_type = pa.struct(
            {"n_tokens": pa.int64(), "posteriors": pa.list_(pa.float64())}
        )

        @arrow_udf("struct<n_tokens: long, posteriors: array<double>>")
        def predict_posteriors(texts: pa.Array) -> pa.Array:
            rows = [
                (n_tokens, _softmax(values @ broadcast_weights.value[features]))
                for n_tokens, features, values in _extract_features(
                    texts, tokenizer.encoder()
                )
            ]
            return pa.array(rows, result_type)

        # Mark the UDF nondeterministic so a downstream filter doesn't tokenise every text twice.
        predict_udf = predict_posteriors.asNondeterministic()
        return with_struct_fields(
            documents, predict_udf(text_or_empty().cast("binary"))
        )


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    tokenizer: Tokenizer,
    max_examples: int = 8192,
    max_domains: int = 256,
) -> DomainClassifier:
    """Train a classifier on documents joined to their ``domain`` in ``labels`` by ``doc_id``.

    Training is limited to the ``max_examples`` labels with the lowest id hashes. Null ids and
    domains are ignored, and examples are deduplicated by id. Raises ``ValueError`` if the sample
    has more than ``max_domains`` domains.
    """
    result_type = pa.struct(
        {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )

    @arrow_udf("struct<features: array<int>, values: array<float>>")
    def featurise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row[1:] for row in _extract_features(texts, tokenizer.encoder())],
            result_type,
        )

    valid_labels = (
        labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "domain").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = with_struct_fields(
        examples, featurise(text_or_empty().cast("binary"))
    ).drop("text")
    sample = (
        first_per_key(examples, ["doc_id"], ["domain", "features"])
        .toArrow()
        .sort_by("doc_id")
    )

    domains, targets = np.unique(sample["domain"].to_pylist(), return_inverse=True)
    if len(domains) > max_domains:
        raise ValueError(f"the labels name more than {max_domains} domains")
    features, values = (
        [row.values.to_numpy() for row in sample[name]] for name in result_type.names
    )
    n_features = tokenizer.encoder().vocabulary_size + _LENGTH_BINS + _VARIETY_BINS
    weights = _fit_weights(
        list(zip(features, values, targets)), n_features, len(domains)
    )
    return DomainClassifier(tokenizer, tuple(domains.tolist()), weights)


def _extract_features(
    texts: pa.Array, encoder: Encoder
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each text's token count and the indices and values of its sparse feature vector."""
    for packed_ids in encoder.encode(texts):
        token_ids = np.frombuffer(packed_ids.as_py(), ID_TYPE)
        unique_ids, counts = np.unique(token_ids, return_counts=True)
        length_bin = min(len(token_ids).bit_length(), _LENGTH_BINS - 1)
        variety_bin = int(
            _VARIETY_BINS * np.log(len(unique_ids) + 1) / np.log(len(token_ids) + 2)
        )
        bin_features = encoder.vocabulary_size + np.array(
            [length_bin, _LENGTH_BINS + variety_bin]
        )
        values = np.append(
            _PRESENCE_WEIGHT + np.sqrt(counts / max(len(token_ids), 1)), [1, 1]
        )
        yield len(token_ids), np.append(unique_ids, bin_features).astype(
            np.int32
        ), values.astype(np.float32)


def _fit_weights(examples: list[tuple], n_features: int, n_domains: int) -> np.ndarray:
    """Minimise cross-entropy with AdaGrad, giving discriminative tokens higher learning rates."""
    learning_rates = _LEARNING_RATE * _compute_token_log_odds(
        examples, n_features, n_domains
    )
    weights = np.zeros((n_features, n_domains), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            features, values, target = examples[i]
            error = _softmax(values @ weights[features]).astype(np.float32)
            error[target] -= 1
            gradient = np.outer(values, error)
            grad_sq_sums[features] += gradient**2
            weights[features] -= (
                learning_rates[features] * gradient / np.sqrt(grad_sq_sums[features])
            )
    return weights


def _compute_token_log_odds(
    examples: list[tuple], n_features: int, n_domains: int
) -> np.ndarray:
    """Compute the absolute log odds ratio of observed to expected counts per token and domain."""
    observed = np.zeros((n_features, n_domains), np.float32)
    for features, _, target in examples:
        observed[features, target] += 1
    feature_totals = observed.sum(axis=1, keepdims=True)
    expected = feature_totals * observed.sum(axis=0) / max(observed.sum(), 1)

    def smoothed_odds(count: np.ndarray) -> np.ndarray:
        return (count + _SMOOTHING) / (feature_totals - count + _SMOOTHING)

    log_odds = abs(np.log(smoothed_odds(observed) / smoothed_odds(expected)))
    log_odds[-_LENGTH_BINS - _VARIETY_BINS :] = 1
    return log_odds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(np.float64) - logits.max(initial=-np.inf))
    return exp_logits / exp_logits.sum()
