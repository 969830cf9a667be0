"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINE = 1 << 30


def bounded_sample(labelled: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a run again chooses the same ones.
    ``label`` names the classes of a model and so has few values.
    Rows without a label are left out.
    """
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return labelled.where(F.lit(False))
    # A filter by a small map, so that the texts stay where they are.
    shares = F.create_map(*[F.lit(value) for name, count in counts for value in (name, per_label / count)])
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_FINE)) / float(_FINE)
    return labelled.where(F.col(label).isNotNull() & (draw < shares[F.col(label)]))
