"""Threshold, calibration, tuning and back-test jobs against plain Python and their own laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from triage.functions.steps import steps_reached
from triage.operators import models as mdl
from triage.plans.messages import messages


def test_training_layout_grows_with_rows(spark):
    assert mdl.fit_partitions(0) == mdl.fit_partitions(400_000) == 16
    assert mdl.fit_partitions(400_001) == 17 and mdl.fit_partitions(10 ** 9) == 40_000
    assert mdl.stable_layout(spark.range(100), ["id"], ["id"]).rdd.getNumPartitions() == 16


def test_steps_are_exact_at_every_boundary(spark):
    scores = [(k / 100, k) for k in range(101)] + [(k / 100 - 1e-12, k - 1) for k in range(1, 101)]
    got = spark.createDataFrame(scores, "score double, want int").withColumn("got", steps_reached(F.col("score"), 100))
    assert got.where("got != want").collect() == []
