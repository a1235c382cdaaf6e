"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(texts: DataFrame, rows: int, most_chars: int) -> DataFrame:
    """At most ``rows`` rows of ``text`` and ``label``, the same ones on every run.

    Rows are drawn by a hash of doc_id from those with a text of up to
    ``most_chars`` characters, so the sample takes bounded memory whatever the
    size of the corpus.
    """
    fit = texts.where(F.length("text").between(1, most_chars) & F.col("label").isNotNull())
    return fit.orderBy(F.xxhash64("doc_id"), "doc_id", "label", F.xxhash64("text")).select("text", "label").limit(rows)


def labelled_sample(texts: DataFrame, rows: int, most_chars: int) -> pa.Table:
    """The rows of ``sample_rows`` as a table in the driver."""
    return sample_rows(texts, rows, most_chars).toArrow()


def sample_of_each_label(texts: DataFrame, rows: int, most_of_label: int, most_chars: int) -> DataFrame:
    """At most ``rows`` rows of ``text`` and ``label``, as evenly from all labels as these allow.

    Every label gives one row before any gives a second one, so a rare label is
    in the sample unless there are more labels than rows. Only doc_ids are
    sorted; the texts of those drawn are looked up afterwards. Rows without
    doc_id are never drawn.
    """
    fit = texts.where(F.length("text").between(1, most_chars) & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    drawn = fit.select("doc_id", "label").withColumn("place", place).where(F.col("place") <= most_of_label)
    drawn = drawn.orderBy("place", *order, "label").limit(rows).select("doc_id").distinct()
    return sample_rows(fit.join(F.broadcast(drawn), "doc_id"), rows, most_chars)


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """Fit a model on a bounded sample of ``text`` and ``label`` in one task; the driver receives the model only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(pa.Table.from_batches(rows)))]})

    found = sample.coalesce(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else fit(pa.table({"text": [], "label": []}))
