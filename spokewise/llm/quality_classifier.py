"""Quality scores from hashed word n-grams and follow-the-leader learning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.hashed_logistic import HashedLogistic, NGrams, fit, labelled_sample
from spokewise.llm.sampling import fit_in_one_task
from spokewise.llm.text_hashing import text_blocks

WORD_NGRAMS = NGrams(words=2, bits=18)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 12_000,
          ngrams: NGrams = WORD_NGRAMS) -> HashedLogistic:
    """Fit on the texts of at most ``max_rows`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``
    (0 or 1). Rows with a null id or label are ignored, a null text counts as
    empty. Without labels every text scores one half.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    return fit_in_one_task(
        sample, lambda rows: fit(rows["text"].combine_chunks(), rows["label"].to_numpy(), ngrams))


def score(text: Column | str, model: HashedLogistic) -> Column:
    """The probability of label 1 for each whole text; null counts as empty.

    The sparse dot product of a text is the mean weight of its word n-grams.
    """
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.probabilities(data, offsets) for _, data, offsets in text_blocks(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return scored(text)
