"""Streaming job that updates each stay's risk score as its messages arrive."""

from pyspark.sql import DataFrame

from stayrisk.operators.linear_terms import LinearTerms
from stayrisk.operators.selection import MESSAGE_VERSION_COLUMNS, newest_messages
from stayrisk.schema import KEY, PATIENT
from stayrisk.streaming.job import StreamingJob
from stayrisk.streaming.tables import UpsertTable


class StayScorer(StreamingJob):
    """Score incoming messages with the logistic models defined in a term table.

    The job is stateless: every score includes its message's version, and the upsert only
    replaces it with a newer version.
    """

    def __init__(self, terms: DataFrame, output_dir: str | None = None):
        super().__init__(terms.sparkSession, output_dir)
        self._models = LinearTerms.from_table(terms)
        self._scores = UpsertTable(
            self.folder.child("scores"), ["model_name", KEY], MESSAGE_VERSION_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = newest_messages(
            self._models.log_odds(batch_df, [KEY, *MESSAGE_VERSION_COLUMNS, PATIENT])
        )
        self._scores.upsert(self._models.predictions(latest_df), batch_id)

    def scores(self) -> DataFrame:
        """Return the probability and prediction for the latest message, per model and stay."""
        return self._scores.read().drop("sent_at")
