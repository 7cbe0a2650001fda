"""Jobs over the events of site visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.attempts import attempts
from dealflow.operators.relational import rank_within_groups
from dealflow.session import read_table


def purchase_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each user's attempts to buy end: (user_id, attempt, viewed_at, clicked_at, purchased_at).

    An attempt leads from a view over a click to a purchase within 24 hours; steps not
    reached are null.  Attempts are numbered 1, 2, ... for each user in the order of time.
    """
    found = attempts(read_table(spark, data_dir, "events"))
    numbered = rank_within_groups(found, "user_id", [F.col("viewed_at"), F.col("view_id")], "attempt")
    return numbered.select("user_id", "attempt", "viewed_at", "clicked_at", "purchased_at")
