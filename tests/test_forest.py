import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from feedcast.models.forest import Forest, ForestModel
from feedcast.session import new_work_dir

WIDE = 300_000


def _rows(spark, rows, width=WIDE):
    """(indicator, number, label) as vectors with one indicator of many and one number in the last place."""
    return spark.createDataFrame(
        [(Vectors.sparse(width, {int(i): 1.0, width - 1: float(x)}), float(y)) for i, x, y in rows], ["features", "label"])


def test_wide_rows_stay_small(spark):
    # Unfolded, these rows would take 24 GB.
    rng = np.random.default_rng(1)
    rows = _rows(spark, [(i % 20_000, x, 10.0 * (x > 0.5)) for i, x in enumerate(rng.random(20_000))])
    scored = Forest("label", classes=False, trees=8, depth=2).fit(rows).transform(rows)
    assert scored.agg(F.corr("prediction", "label")).first()[0] > 0.9


@pytest.mark.parametrize("stored", ["all values", "values that are not zero"])
def test_finds_splits_on_indicators_and_numbers(spark, stored):
    rng = np.random.default_rng(2)
    made = [(i, x, 5.0 if i == 1 else 1.0 + (x > 0)) for i, x in zip(rng.integers(0, 3, 600), rng.integers(-3, 4, 600))]
    rows = _rows(spark, made, 4)
    if stored == "all values":
        rows = spark.createDataFrame([(Vectors.dense(r.features.toArray()), r.label) for r in rows.collect()], ["features", "label"])
    numbers = Forest("label", classes=False, trees=30).fit(rows).transform(rows)
    assert numbers.where("abs(prediction - label) > 1").count() == 0
    classes = Forest("label", classes=True, trees=30).fit(rows).transform(rows)
    assert classes.where("prediction = label").count() > 570


def test_same_forest_in_any_order_and_after_loading(spark):
    rng = np.random.default_rng(3)
    rows = _rows(spark, [(i, x, i + x) for i, x in zip(rng.integers(0, 30, 500), rng.random(500))], 50)
    one, other = (Forest("label", classes=False, trees=5).fit(rows.repartition(n)) for n in (1, 7))
    path = new_work_dir(spark, "test-forest")
    one.save(path)
    expected = one.transform(rows).select("prediction").collect()
    assert ForestModel.load(path).transform(rows).select("prediction").collect() == expected
    assert [r[0] for r in other.transform(rows).select("prediction").collect()] == pytest.approx([r[0] for r in expected])


def test_few_rows(spark):
    # With one row, most trees draw none.
    for classes in (False, True):
        row = _rows(spark, [(1, 2.0, 3.0)], 5)
        assert Forest("label", classes=classes, trees=20).fit(row).transform(row).first()["prediction"] == 3.0
