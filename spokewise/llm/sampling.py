"""Fitting a model on a bounded sample, in one executor task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

Model = TypeVar("Model")
MAX_BYTES = 200_000_000  # of a sample


def among_lowest(hash_: Column, wanted: int, total: Column | int) -> Column:
    """Whether a 64-bit hash is low enough to be one of the ``wanted`` lowest of ``total``.

    About one and a half times as many pass, so that very few rows are ordered to find
    the lowest ones.
    """
    share = F.lit(1.5 * wanted + 300) / F.greatest(total if isinstance(total, Column) else F.lit(total), F.lit(1))
    return hash_.cast("double") <= share * float(1 << 64) - float(1 << 63)


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """``fit`` of the whole sample, ordered by all its columns so that reruns agree.

    The caller bounds the rows of the sample. After ``MAX_BYTES`` the rest is left out, so
    that very long texts and repeated ids don't fill the task. Only the model comes back.
    """
    schema = to_arrow_schema(sample.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            if size < MAX_BYTES:
                rows.append(batch)
                size += batch.nbytes
        table = pa.Table.from_batches(rows) if rows else schema.empty_table()
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(table))], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(*sample.columns)
    fitted = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(bytes(fitted["model"])) if fitted else fit(schema.empty_table())
