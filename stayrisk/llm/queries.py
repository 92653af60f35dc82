"""Jobs that run each operator on the tables in a data directory with its production parameters."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stayrisk.llm.boilerplate import extract_host, remove_boilerplate
from stayrisk.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from stayrisk.llm.corpus import read_corpus_table
from stayrisk.llm.decontamination import find_contamination
from stayrisk.llm.licenses import scan_licenses
from stayrisk.llm.mixing import assign_sampling_rates
from stayrisk.llm.quality import COUNT_COLUMNS, QualityModel, assess_quality
from stayrisk.llm.repeats import remove_repeated_substrings
from stayrisk.llm.simhash import near_duplicate_groups
from stayrisk.llm.topics import with_topics
from stayrisk.llm.toxicity import ToxicityModel, score_toxicity


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of ids whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read column ``name`` of the ``labels`` table as ``label``, excluding held-out ids."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~is_held_out()).select("doc_id", F.col(name).alias("label"))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document and report how many were removed."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), extract_host(F.col("source"))
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return each document's removed byte count and a digest of the rest."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling rates and copy counts for a mix of half the tokens, balanced by source, language and topic."""
    weighted = assign_sampling_rates(
        with_topics(read_corpus_table(spark, data_dir, "documents"))
    )
    return weighted.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", "n_copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, ToxicityModel.fit(docs, training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its calibrated probability of high quality, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assessed = assess_quality(
        docs, QualityModel.fit(docs, training_labels(spark, data_dir, "quality"))
    )
    return assessed.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate cluster at Hamming radius 3."""
    clusters = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and best match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    results = find_contamination(docs, benchmark).withColumn(
        "best", F.get("matches", 0)
    )
    return results.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        "best.item_id",
        "best.similarity",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match with its position, and the names of all detected licenses."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    license_names = F.array_join(
        F.array_sort(F.array_distinct("licenses.license")), ","
    )
    return scanned.withColumn("best", F.get("licenses", 0)).select(
        "doc_id", "best.*", license_names.alias("all_licenses")
    )


def chat_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and return counts and digests of their turns and loss-masked text for auditing.

    Digests are order-sensitive, so the parts of a split conversation are sorted and hashed incrementally by batch.
    """
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = formatted.withColumn("turns", template.parse(F.col("text"))).select(
        "conv_id",
        "part",
        "n_parts",
        "n_messages",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(serialized_turns, "").alias("transcript"),
        template.masked_text(F.col("text"), F.col("loss_spans")).alias("masked"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    parts = parts.withColumn("loss_chars", F.length("masked").cast("bigint"))
    single_part_digests = parts.where(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
    schema = to_arrow_schema(single_part_digests.schema.toNullable())

    def hash_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            totals = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_messages"), 0
            )
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for row in rows:
                totals = {name: total + row[name] for name, total in totals.items()}
                turns_hash.update(row["transcript"].encode())
                loss_hash.update(row["masked"].encode())
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **digests}], schema
            )

    multipart_rows = (
        parts.where(F.col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.unionByName(
        multipart_rows.mapInArrow(
            hash_conversations, single_part_digests.schema.toNullable()
        )
    )
