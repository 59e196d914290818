"""The fetcher interface for downloading URLs, and a fetcher that replays recorded responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from postlake.operators.joins import disable_broadcast

# Takes rows with unique ``url`` values and returns each once, adding ``http_status``, ``body`` and
# ``error``. If there is no response, the first two are null and ``error`` gives the reason.
Fetcher = Callable[[DataFrame], DataFrame]

# Error and outcome value for a response body that exceeds the configured size limit.
TOO_LARGE = "too_large"


def make_recorded_fetcher(responses: DataFrame) -> Fetcher:
    """Return a fetcher that replays at most one ``http_status`` and ``body`` per ``url``."""
    timeout_error = when(col("http_status").isNull(), "timed out")
    recorded_df = responses.select(
        "url", "http_status", "body", timeout_error.alias("error")
    )

    def fetch(requests: DataFrame) -> DataFrame:
        no_response_error = when(col("http_status").isNull(), "no recorded response")
        joined_df = requests.join(disable_broadcast(recorded_df), "url", "left")
        return joined_df.withColumn("error", coalesce("error", no_response_error))

    return fetch
