"""The popularity model of a line and trees."""

from __future__ import annotations

import pytest
from trackstats.plans import training, trees


def test_few_rows_and_unknown_names(spark, odd):
    assert trees.nonlinear_popularity_model(spark, odd).where("prediction NOT BETWEEN 0 AND 100").isEmpty()
    few = spark.createDataFrame([("a", 0.1, 0.2, -5.0, 0.0, 10.0, 20, 30)], ["id", *training.FEATURES, training.TARGET])
    assert trees.predicted_by_trees(few, trees.fit_trees(few)).first().prediction == 30
    with pytest.raises(ValueError, match="no stored model"):
        trees.load_trees(spark, "nobody")
