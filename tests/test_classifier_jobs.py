"""The classifier jobs from tuning to saved models, on small grids."""

import glob
import os
import tempfile

import pytest
from plover.operators.features import zero_filled
from plover.plans import sentiment_tables as st

PARAMS = {"logistic_regression": {"reg_param": 0.001, "max_iter": 5}, "random_forest": {"num_trees": 3, "max_depth": 4}}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def predicted(spark, odd):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(st, "chosen_params", lambda spark, source, model: PARAMS[model])
        return st.predict_sentiment(spark, odd).collect()


def test_null_and_nan_become_zero(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (0.25,), (-1.0,)], "x double")
    assert [r[0] for r in rows.select(zero_filled("x")).collect()] == [0.0, 0.0, 0.25, -1.0]
