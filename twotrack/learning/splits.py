"""Time-based train/test splits, so that a model is evaluated on calls later than its training data."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_by_time(label_col: str, timestamp_col: str, test_from: datetime) -> Column:
    """Return 'unlabelled' if the label is null, 'train' for rows before ``test_from``, and 'test' otherwise."""
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(F.col(timestamp_col) < test_from, "train")
        .otherwise("test")
    )
