"""Scores from 0 to 1 on a scale of equal steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def steps_reached(score: Column, steps: int) -> Column:
    """The largest k with k / steps <= score; exact also where ``score * steps`` is rounded across a step."""
    guess = F.floor(score * steps)
    return (F.when((guess + 1) / F.lit(float(steps)) <= score, guess + 1)
            .when(guess / F.lit(float(steps)) > score, guess - 1).otherwise(guess).cast("int"))
