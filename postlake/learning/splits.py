"""Time-based and hash-based train/test splits. Both assign each row independently."""

from pyspark.sql import Column
from pyspark.sql.functions import md5

# Posts from 1 June 2024, 00:00 UTC onwards form the test set; earlier posts form the training set.
HOLD_OUT_FROM = 1_717_200_000


def is_in_holdout_split(key: Column) -> Column:
    """Return whether a key is in the 25% holdout split: its hex MD5 starts with 0 to 3."""
    return md5(key) < "4"
