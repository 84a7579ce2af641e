"""Toxicity scores of whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.arrow import SLICE_ROWS, map_slices
from citylake.llm.subword import SubwordModel, fit, labelled_bags, sample_per_label

# Labelled texts of each class that training uses: clean ones and toxic ones.
TRAINING_TEXTS = {0: 5000, 1: 2000}
THRESHOLD = 0.5


@dataclass
class ToxicityModel:
    """``classifier`` is None if nothing was labelled toxic; every score is then 0."""

    classifier: SubwordModel | None

    def start(self):
        score = self.classifier and self.classifier.probabilities

        def predict(ids, texts):
            scores = [float(min(1.0, score(t)[1])) if score else 0.0 for t in texts]
            return ids, scores

        return predict


def train_toxicity_model(docs: DataFrame, labels: DataFrame, bounds: dict = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    About ``bounds`` labels of either value are chosen before any text is read, so the label
    side of the join has a fixed size bound whatever the size of the corpus.
    """
    marks = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    chosen = sample_per_label(marks, bounds).dropDuplicates(["doc_id"])
    rows = labelled_bags(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    if len({label for _, label in rows}) < 2:
        return ToxicityModel(None)
    return ToxicityModel(fit(rows, [0, 1])[0])


class _Filter:
    """Marks the rows of a batch whose texts pass."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __call__(self, batches):
        score = self.model.start()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            parts = (texts.slice(at, SLICE_ROWS).to_pylist() for at in range(0, len(texts), SLICE_ROWS))
            toxic = [s >= THRESHOLD for part in parts for s in score(None, part)[1]]
            yield batch.filter(pa.array([not t for t in toxic], pa.bool_()))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text is toxic; all columns pass unchanged."""
    return docs.mapInArrow(_Filter(model), docs.schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``: the probability that the text
    is toxic, and 1 from ``THRESHOLD`` on. Null and empty texts get the score of a text
    without words. Only ``text`` enters a score, all of it."""
    scored = map_slices(docs.select("doc_id", "text"), model, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
