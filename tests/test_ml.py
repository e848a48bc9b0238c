from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabseries.ml import baselines, classification, splits
from tabseries.ml.classification import StoppingCriteria
from tabseries.ml.preprocessing import Imputer, Scaler, with_log_features
from tabseries.ml.training import weighted_examples, with_feature_vector
from tabseries.operators import ordering
from tests import brute_force
from tests.support import assert_rows


@pytest.mark.parametrize(
    "rows, percent", [(100, 33), (101, 33), (100, 7), (9, 0), (9, 100), (1, 20)]
)
def test_random_split_has_exact_sizes_regardless_of_row_order(spark, rows, percent):
    split = splits.random_split(
        spark.range(rows).repartition(3), "id", percent / 100, seed=42
    )
    holdout_ids = brute_force.select_holdout_ids(range(rows), percent)
    assert_rows(split.test.select("id"), zip(holdout_ids))
    assert (split.train_rows, split.test_rows) == (
        split.train.count(),
        len(holdout_ids),
    )


def test_random_split_rejects_invalid_test_fraction(spark):
    with pytest.raises(ValueError, match="1.5"):
        splits.random_split(spark.range(3), "id", 1.5, seed=1)


@pytest.mark.parametrize("direct_rows", [0, 1000], ids=["sorted", "direct"])
def test_temporal_split_allows_same_date_in_train_and_test(
    table, monkeypatch, direct_rows
):
    monkeypatch.setattr(ordering, "DIRECT_SELECTION_ROWS", direct_rows)
    days = [date(2020, 1, day) for day in (1, 2, 3)]
    df = table("key string, day date", [(key, day) for key in "cab" for day in days])
    split = splits.temporal_split(df, "day", ["key"], 0.2)
    assert_rows(split.test.drop("split"), [("b", days[2]), ("c", days[2])])
    assert_rows(
        split.spans("day"),
        [("train", 7, days[0], days[2]), ("test", 2, days[2], days[2])],
    )
    assert_rows(
        splits.ordered_split(df, ["day", "key"], 0.2).rows, split.rows.collect()
    )


def test_stratified_folds_are_balanced_overall_and_per_label(spark, at_both_sizes):
    df = spark.range(103).withColumn("label", col("id") < 21)
    fold_assignments = splits.with_stratified_folds(
        df, "id", "label", folds=5, seed=1
    ).collect()
    for labels in ([True], [False], [True, False]):
        fold_sizes = Counter(
            row["fold"] for row in fold_assignments if row["label"] in labels
        )
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_imputer_learns_fill_value_per_column(spark, table):
    train_df = table(
        "x double, a string, b string",
        [(1, "b", "v"), (2, "b", "u"), (None, "a", None)],
    )
    imputer = Imputer.fit(train_df, ["x"], ["a", "b"])
    test_df = table("x double, a string, b string", [(None, None, None), (9, "z", "z")])
    assert_rows(imputer.apply(test_df), [(1.5, "b", "u"), (9.0, "z", "z")])
    assert_rows(
        imputer.table(spark), [("x", 1.5, None), ("a", None, "b"), ("b", None, "u")]
    )


def test_scaler_shifts_constant_columns_and_does_not_clip(table):
    ddl = "x int, constant double, empty double"
    train_df = table(ddl, [(x, 0.1, None) for x in (1, 2, 3)]).repartition(2)
    test_df = table(ddl, [(3, 0.1, 1), (5, 1.1, 1)])
    standardized_df = Scaler.fit(train_df, train_df.columns, "standard").apply(test_df)
    assert_rows(standardized_df, [(1.5**0.5, 0.0, None), (3 * 1.5**0.5, 1.0, None)])
    minmax_df = Scaler.fit(train_df, train_df.columns, "minmax").apply(test_df)
    assert_rows(minmax_df, [(1.0, 0.0, None), (2.0, 1.0, None)])
    with pytest.raises(ValueError, match="robust"):
        Scaler.fit(train_df, train_df.columns, "robust")


def test_log_features_skip_negative_and_missing_columns(table):
    log_df, skipped_cols = with_log_features(
        table("a int, b int", [(0, 1), (None, -1)]), ["a", "b", "c"]
    )
    assert skipped_cols == ["b", "c"]
    assert_rows(log_df.drop("a", "b"), [(0.0, None, None), (None, None, None)])


@pytest.mark.parametrize("inlined_classes", [0, 50], ids=["sorted", "inlined"])
def test_nearest_mean_matches_brute_force(
    as_if_large, table, monkeypatch, inlined_classes
):
    monkeypatch.setattr(baselines, "MAX_INLINED_CLASSES", inlined_classes)
    means = {"d": 0, "c": 0, "b": 2, "e": 4, "a": 90}
    rows = [
        (label, mean + offset, 1)
        for label, mean in means.items()
        for offset in range(-70, 71)
    ]
    counts_df = table("label string, x double, n bigint", rows)
    predictions = baselines.predict_nearest_mean(counts_df, "label", "x", "n").collect()
    assert len(predictions) == len(rows)
    for _, x, _, predicted in predictions:
        assert predicted == min(means, key=lambda label: (abs(x - means[label]), label))


@pytest.fixture
def line(spark):
    x = col("id").cast("double")
    return spark.range(60).withColumns(
        {"x": x, "twice": 2 * x, "one": lit(1), "y": 3 * x + 5}
    )


@pytest.fixture
def noisy_classes(table):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 8, (240, 2))
    labels = (x @ [1, -2] + rng.normal(3, 3, 240) > 0).astype(int)
    rows = np.column_stack([x, labels, np.arange(240) % 3]).tolist()
    return table("a int, b int, label int, fold int", rows).coalesce(1), x, labels


def test_weighted_logistic_fit_matches_fit_on_all_rows(noisy_classes):
    df, x, labels = noisy_classes
    weighted_df = weighted_examples(
        df.withColumn("constant", lit(0.1)), ["a", "b", "constant"]
    )
    assert weighted_df.count() < 128
    model = classification.fit_logistic(
        weighted_df, 240, StoppingCriteria.at_optimum(240)
    )
    assert model.coefficients[2] == 0
    probabilities = 1 / (
        1 + np.exp(-x @ model.coefficients.toArray()[:2] - model.intercept)
    )
    np.testing.assert_allclose(
        probabilities, brute_force.fit_predict_logistic(x, labels, x), atol=1e-4
    )


def test_cross_validation_fits_every_param_combination_on_every_fold(
    noisy_classes, monkeypatch
):
    fit_calls = []
    original_fit = classification.fit_logistic
    monkeypatch.setattr(
        classification,
        "fit_logistic",
        lambda *args: fit_calls.append(args[1:]) or original_fit(*args),
    )
    train_df = with_feature_vector(noisy_classes[0], ["a", "b"])
    scores = classification.cross_validate(train_df, [1e-3], [0, 50, 60])
    assert sorted(fit_calls) == sorted([(160, params) for params in scores] * 3)
    assert classification.select_best_params(scores) == StoppingCriteria(1e-3, 50)
