"""Deterministic train/test split for labelled rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TEST_SPLIT_MODULUS = 5


def assign_split(key_col: str, label_col: str) -> Column:
    """Assign ``unlabelled``, ``test`` or ``train``. Labelled rows are split by key alone, so the split is stable."""
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(col(key_col) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
