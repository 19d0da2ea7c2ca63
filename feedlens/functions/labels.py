"""Sentiment label from a compound score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label thresholds of the compound score; both are inclusive.
POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05


def sentiment_label(score: Column, positive: float = POSITIVE_THRESHOLD,
                    negative: float = NEGATIVE_THRESHOLD) -> Column:
    """'positive' at >= 0.05, 'negative' at <= -0.05, else 'neutral'.

    NULL and NaN are neutral.  NaN is tested first because Spark orders NaN above every
    number, so ``NaN >= 0.05`` would be true.
    """
    return (F.when(score.isNull() | F.isnan(score), F.lit("neutral"))
            .when(score >= F.lit(positive), F.lit("positive"))
            .when(score <= F.lit(negative), F.lit("negative"))
            .otherwise(F.lit("neutral")))
