"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, docs: DataFrame, label: str, most: int, per_class: bool = False) -> pd.DataFrame:
    """doc_id, text and label of about `most` labelled documents (of each class, if `per_class`).

    `labels` has doc_id and the label. Rows are chosen by the hash of their id before any text is
    read: all have the same chance within their class, and a rerun chooses the same ones. Only the
    number of rows per class, and then the chosen documents, come to the driver.
    """
    labels = labels.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    if not counts:
        return pd.DataFrame({"doc_id": [], "text": [], label: []})
    total = sum(counts.values())
    spot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, most / (n if per_class else total))))
    chosen = labels.where(spot < share[F.col(label)])  # at most some `most` rows per class: small enough to broadcast
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", "text", label).toArrow().to_pandas().sort_values(["doc_id", "text"], ignore_index=True)
