"""Build a training mix: toxicity filtering, boilerplate removal, near-deduplication, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. Each stage processes the full output of the previous one, and all but the last preserve the input
columns. Nulls, empty and long texts, duplicate rows and extra columns are handled as documented by each stage's
operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.llm.boilerplate import drop_boilerplate, extract_host
from stayrisk.llm.corpus import read_corpus_table, store
from stayrisk.llm.decontamination import drop_contaminated
from stayrisk.llm.mixing import mix_documents
from stayrisk.llm.queries import training_labels
from stayrisk.llm.simhash import drop_near_duplicates
from stayrisk.llm.topics import with_topics
from stayrisk.llm.toxicity import ToxicityModel, drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised model on the documents and drop those classified as toxic. Empty texts are kept."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, training_labels(spark, sf_dir, "toxic"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    return drop_boilerplate(docs, extract_host(F.col("source"))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. A null source or language is its own category."""
    return mix_documents(with_topics(docs))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
