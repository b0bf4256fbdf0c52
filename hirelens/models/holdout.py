"""Train/test split for job postings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag every fifth posting id as held out from training. Held-out postings are still scored."""
    return F.col("posting_id") % _HOLDOUT_MODULUS == 0
