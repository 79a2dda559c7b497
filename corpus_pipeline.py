"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. The first stage drops null and empty texts, and
the second drops duplicate rows; if such rows reach a later stage anyway, that stage's operator
determines how they are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from lotline.llm import language, pii, queries, simhash
from lotline.llm.domains import fit_domain_classifier
from lotline.llm.mixing import fit_mixture
from lotline.sources.scratch import ScratchDir


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on the ``lang`` labels and drop texts that clearly match none."""
    predictions = language.identify_languages(
        _nest_columns(docs), language.fit_dictionaries(docs)
    )
    return _unnest_columns(predictions.filter(~col("rejected")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, ScratchDir(spark, "simhash"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target domain weights. Rates are capped at 1 to avoid adding duplicates."""
    labels = queries.domain_labels(docs, queries.read_table(spark, sf_dir, "labels"))
    classifier = fit_domain_classifier(docs, labels, queries.default_tokenizer(spark))
    classified = ScratchDir(spark, "mixing").save(
        classifier.classify(_nest_columns(docs))
    )
    mixture = fit_mixture(
        classified, classifier.domains, queries.DOMAIN_WEIGHTS, max_rate=1.0
    )
    return _unnest_columns(mixture.sample(classified))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed sequence."""
    return queries.pack_documents(docs, queries.default_tokenizer(spark), keep_ids=True)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", redact),
    ("mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each output to the shared checkpoint directory."""
    scratch = ScratchDir(spark, "pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest columns in a struct to avoid collisions with operator output, without copying the text."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unnest_columns(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
