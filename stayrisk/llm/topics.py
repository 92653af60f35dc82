"""Keyword-based topic labels and word counts, for mixing corpora that lack this metadata."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import text_or_empty
from stayrisk.llm.kernels.batches import apply_in_slices
from stayrisk.llm.kernels.words import Words

GENERAL = "general"

# Keywords for each topic. A trailing ``*`` marks a stem (prefix match).
KEYWORDS = {
    "business": "account* bank* company contact customer* email invoice* market* phone price* revenue*",
    "health": "clinic* diagnos* disease* doctor* hospital* medic* patient* symptom* therap*",
    "law": "attorney* contract* copyright* court* lawsuit* legal* licenc* licens* rights statut*",
    "science": "atom* equation* experiment* hypothes* molecul* physic* research* theorem*",
    "sport": "athlet* champion* football league* olympi* soccer stadium* tournament*",
    "technology": "algorithm* api comput* database* http https key password* server* software token",
}


def with_topics(docs: DataFrame, keywords: Mapping[str, str] = KEYWORDS) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count) and ``topic`` (the topic with the most keyword matches).

    Ties go to the first topic. Texts without keywords, including null and empty texts, are labelled ``GENERAL``.
    """
    topic_names = [GENERAL, *keywords]
    terms = [term for topic_terms in keywords.values() for term in topic_terms.split()]
    term_to_topic = np.array(
        [
            topic_id
            for topic_id, topic_terms in enumerate(keywords.values(), 1)
            for _ in topic_terms.split()
        ]
        + [-1]
    )

    def annotate_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        topic_ids = words.tally(
            term_to_topic[words.find(terms)], len(topic_names)
        ).argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(topic_names).take(topic_ids), words.n_words],
            ["topic", "n_tokens"],
        )

    annotations = F.arrow_udf(
        apply_in_slices(annotate_texts), "topic string, n_tokens bigint"
    )(text_or_empty())
    return docs.withColumns(
        {"topic": annotations["topic"], "n_tokens": annotations["n_tokens"]}
    )
