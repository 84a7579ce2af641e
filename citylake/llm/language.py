"""Language identification of whole texts, with calibrated rejection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices
from citylake.llm.subword import SubwordModel, fit, labelled_bags, sample_per_label

UNDETERMINED = "und"
# Labelled texts that training uses of each language.
TEXTS_PER_LANGUAGE = 700
# Share of accepted predictions that must be right on the calibration rows.
TARGET_PRECISION = 0.995


@dataclass
class LanguageModel:
    """A classifier and the score below which its prediction is better not trusted."""

    classifier: SubwordModel | None
    reject_below: float

    def start(self):
        score = self.classifier and self.classifier.probabilities

        def predict(ids, texts):
            names, scores = [], []
            for text in texts:
                if score is None or text is None or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                else:
                    p = score(text)
                    best = int(p.argmax())
                    names.append(self.classifier.classes[best])
                    scores.append(float(min(1.0, p[best])))
            return ids, names, scores, [s >= self.reject_below and n != UNDETERMINED for s, n in zip(scores, names)]

        return predict


def train_language_model(examples: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``examples`` (``doc_id, text, label``), about ``per_language`` texts of each
    label. Rows without a text or label are ignored; without any, every text is undetermined.

    The rejection threshold is the lowest score from which on the accepted calibration rows
    reach ``TARGET_PRECISION``.
    """
    known = examples.where("doc_id is not null and text is not null and label is not null")
    rows = labelled_bags(sample_per_label(known, per_language))
    if not rows:
        return LanguageModel(None, 1.0)
    model, p, truth = fit(rows, sorted({label for _, label in rows}))
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum((p.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= TARGET_PRECISION)
    return LanguageModel(model, float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``.

    ``lang_pred`` is the likeliest learned language and ``accepted`` tells whether its score
    passes the rejection threshold. A null text, or one without a letter, is ``und`` with
    score 0. Only ``text`` enters a prediction, all of it.
    """
    rows = docs.select("doc_id", "text")
    return map_slices(rows, model, "doc_id bigint, lang_pred string, score double, accepted boolean")


def id_remainder(modulus: int, column: str = "doc_id"):
    """``crc32`` of the id as text, modulo ``modulus``: a split that never changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus
