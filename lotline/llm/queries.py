"""Queries that run the corpus operators with default settings on full tables in ``data_dir``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    map_from_arrays,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from lotline.llm import (
    language,
    packing,
    pii,
    simhash,
    token_store,
    urls,
    vector_search,
)
from lotline.llm.domains import fit_domain_classifier
from lotline.llm.mixing import fit_mixture
from lotline.llm.tokens import Tokenizer, resolve_tokenizer_path
from lotline.session import create_small_df
from lotline.sources.inputs import table_path
from lotline.sources.scratch import ScratchDir

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

# Target token shares: clean text by language, plus a small amount of low-quality and toxic text.
DOMAIN_WEIGHTS = {
    "en": 0.54,
    "de": 0.15,
    "fr": 0.15,
    "es": 0.1,
    "low_quality": 0.03,
    "toxic": 0.03,
}

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Return the tokenizer these jobs use for token counting and encoding."""
    return Tokenizer(spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))


def domain_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labelled document a domain: toxic, low quality, or otherwise its language."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("toxic") == 0) & (col("quality") == 1), col("lang"))
    )
    distinct_labels = labels.select("doc_id", "quality", "toxic").distinct()
    labelled = distinct_labels.join(
        documents.select("doc_id", "lang").distinct(), "doc_id"
    )
    return labelled.select("doc_id", domain.alias("domain"))


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = DOMAIN_WEIGHTS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count, posteriors, sampling rate and copies for the target mix."""
    documents = read_table(spark, data_dir, "documents")
    labels = domain_labels(documents, read_table(spark, data_dir, "labels"))
    classifier = fit_domain_classifier(
        documents, labels, default_tokenizer(spark, tokenizer_dir)
    )
    classified = classifier.classify(documents).select(
        "doc_id", "source", "n_tokens", "posteriors"
    )
    classified = ScratchDir(spark, "mixing").save(classified)
    domain_names = lit(list(classifier.domains)).cast("array<string>")
    rates = fit_mixture(classified, classifier.domains, weights).with_rates(classified)
    return rates.withColumn(
        "posteriors", to_json(map_from_arrays(domain_names, "posteriors"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the ``always_kept`` kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [
        recogniser.kind for recogniser in pii.RECOGNISERS if recogniser.always_kept
    ]
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("max_score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents")
    dictionaries = language.fit_dictionaries(documents.filter(~held_out))
    predictions = language.identify_languages(documents, dictionaries)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(documents, ScratchDir(spark, "simhash"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    rules_df = create_small_df(spark, rules, "host string, path string, verdict string")
    verdicts = urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, *, keep_ids: bool, end_id: int = 1
) -> DataFrame:
    """Chunk and pack documents, adding each chunk's token id checksum, sequence id and offset."""
    chunks = packing.chunk_documents(documents, tokenizer, SEQUENCE_TOKENS, end_id)
    chunks = chunks.withColumn("ids_crc32", crc32("ids"))
    if not keep_ids:
        chunks = chunks.drop("ids")
    n_streams = packing.choose_stream_count(documents)
    return packing.pack(chunks, SEQUENCE_TOKENS, n_streams, content=["ids_crc32"])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each document chunk by best-fit packing."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(
        documents, default_tokenizer(spark, tokenizer_dir), keep_ids=False
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % every == 0)
    return vector_search.find_nearest_neighbours(
        queries, embeddings, k, ScratchDir(spark, "neighbours")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read it back, replacing token ids with checksums."""
    folder = folder or ScratchDir(spark, "tokens").path
    documents = read_table(spark, data_dir, "documents")
    tokenizer = default_tokenizer(spark, tokenizer_dir)
    token_store.write_token_store(documents, folder, tokenizer, end_id)
    stored = token_store.read_token_store(spark, folder)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")
