"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document in the corpus. A generative label model
estimates their accuracies and correlations from their agreement, and combines the votes into a soft label per
document. A linear classifier is trained on these labels. Scoring uses only the classifier, so a score depends only on
the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.draws import DEFAULT_SEED, random_fraction
from stayrisk.kernels.arrays import matrix_to_list_array, sparse_product
from stayrisk.llm.abuse_lexicons import LEXICONS, PATTERNS
from stayrisk.llm.corpus import (
    document_key_columns,
    store,
    text_or_empty,
    unpack_row,
    pack_row,
)
from stayrisk.llm.kernels.batches import apply_in_slices
from stayrisk.llm.label_model import LabelModel
from stayrisk.llm.linear import (
    SPARSE_ROW_TYPE,
    LinearModel,
    fit_logistic,
    labelled_sample,
    sigmoid,
)
from stayrisk.llm.saved_model import JsonModelMixin
from stayrisk.llm.voters import Voters, mine_lexicons

DEFAULT_THRESHOLD = 0.7
DEFAULT_VOTERS = Voters(
    {name: terms.split() for name, terms in LEXICONS.items()}, PATTERNS
)


@dataclass(frozen=True)
class ToxicityModel(JsonModelMixin):
    """The voters, their fitted label model, and the classifier trained on its posterior labels."""

    voters: Voters
    label_model: LabelModel
    classifier: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: Voters = DEFAULT_VOTERS,
        max_labelled: int = 20_000,
        max_mined_terms: int = 2000,
        training_rows: int = 100_000,
    ) -> "ToxicityModel":
        """Fit the model on all documents and any available ``labels`` (``doc_id``, ``label``; 1 is toxic).

        Up to ``max_labelled`` labelled documents are used to mine three more lexicons (at most ``max_mined_terms``
        terms in total) and to supervise the label model, where they carry the same total weight as the corpus. Votes
        are counted over all documents. The classifier is trained on the posterior labels of a sample of about
        ``training_rows`` documents.

        ``labels`` may be empty; see ``labelled_sample`` for the handling of null, duplicate and conflicting labels.
        If no voter ever matches, every text gets the same low score.
        """
        sample = store(labelled_sample(docs, labels, max_labelled))
        voters = Voters(
            {**voters.lexicons, **mine_lexicons(sample, max_mined_terms)},
            voters.patterns,
        )

        def extract_signals(texts: pa.Array) -> pa.Array:
            votes, features = voters.read(texts)
            return pa.StructArray.from_arrays(
                [matrix_to_list_array(votes), features], ["votes", "features"]
            )

        signals = F.arrow_udf(
            apply_in_slices(extract_signals),
            f"votes array<tinyint>, features {SPARSE_ROW_TYPE}",
        )(text_or_empty())
        is_training_row = (
            random_fraction(
                F.struct(*document_key_columns()), "toxicity training", DEFAULT_SEED
            )
            * docs.count()
            < training_rows
        )
        featurized = docs.select(
            is_training_row.alias("trains"), signals.alias("reading")
        )
        corpus = store(
            featurized.selectExpr(
                "reading.votes", "if(trains, reading.features, NULL) AS features"
            )
        )
        label_model = _fit_label_model(
            corpus, sample.select("label", signals["votes"].alias("votes")), voters
        )

        def compute_posterior(votes: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(
                    votes.flatten().to_numpy().reshape(-1, len(voters.names))
                )
            )

        training_sample = corpus.filter(F.col("features").isNotNull())
        training_data = training_sample.select(
            "features",
            F.arrow_udf(compute_posterior, "double")("votes").alias("target"),
        )
        return cls(
            voters,
            label_model,
            fit_logistic(training_data, voters.n_features, ridge=1e-3),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            weighted_sums = sparse_product(
                self.voters.read(texts)[1], self.classifier.weights[None]
            )
            return pa.array(sigmoid(self.classifier.intercept + weighted_sums[:, 0]))

        return F.arrow_udf(apply_in_slices(predict_proba), "double")(
            F.coalesce(text, F.lit(""))
        )

    def describe_voters(self) -> list[dict]:
        """Return each voter's estimated accuracy, the voter it depends on, and their correlation given the label."""
        names, model = self.voters.names, self.label_model
        return [
            {
                "voter": name,
                "accuracy": float(model.accuracies[index]),
                "depends_on": names[parent] if parent >= 0 else None,
                "correlation": (
                    float(model.correlations[index, parent]) if parent >= 0 else None
                ),
            }
            for index, (name, parent) in enumerate(zip(names, model.parents))
        ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0) to every input row.

    Existing columns with these names are replaced. Null and empty texts get the score of a text with no matches.
    Rows are scored independently, regardless of id; empty input returns no rows.
    """
    scored = docs.select(pack_row(), model.score(F.col("text")).alias("score"))
    return unpack_row(
        scored,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _fit_label_model(
    corpus: DataFrame, labelled: DataFrame, voters: Voters
) -> LabelModel:
    """Fit the label model to the counts of vote combinations, of which there are at most ``3 * 2 ** MAX_VOTERS``."""
    all_votes = labelled.unionByName(corpus.select("votes"), allowMissingColumns=True)
    vote_counts = all_votes.groupBy("label", "votes").count().toArrow()
    votes = (
        vote_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(voters.names))
    )
    labels = vote_counts["label"].to_numpy()
    weights = vote_counts["count"].to_numpy().astype(float)
    is_labelled = ~np.isnan(labels)
    weights[~is_labelled] *= (
        weights[is_labelled].sum() / weights[~is_labelled].sum()
        if is_labelled.any()
        else 1
    )
    order = np.lexsort([labels, *votes.T])
    return LabelModel.fit(votes[order], weights[order], labels[order])
