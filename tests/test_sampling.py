"""Tests for sampling and splitting: exact sizes, uniformity, and independence from partitioning."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators.sampling import (
    MissingLabelError,
    balance_labels,
    allocate_test_sizes,
    sample_exactly,
    sample_fraction,
    with_folds,
    with_split,
)
from riskloom.plans import exploration, samples
from riskloom.plans.common_sql import TRAINABLE_HISTORY
from riskloom.schema import FULL_FEATURES
from riskloom.sources.datasets import read_history
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_executed_plan,
    to_sorted_rows,
    make_history_row,
    write_tables,
)

ID_COLUMNS = ["id"]


def make_labelled_df(spark, fraud_count, legitimate_count):
    return spark.range(fraud_count + legitimate_count).selectExpr(
        "id", f"int(id < {fraud_count}) AS isFraud"
    )


def count_per_quartile(sampled_ids, population_ids):
    return [
        len(set(quartile) & set(sampled_ids))
        for quartile in np.array_split(sorted(population_ids), 4)
    ]


def ids(table):
    return table["txn_id"].to_pylist()


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_fraction(df, 0.3, ID_COLUMNS, seed),
        lambda df, seed: sample_exactly(df, 77, ID_COLUMNS, seed),
        lambda df, seed: balance_labels(df, ID_COLUMNS, seed),
        lambda df, seed: with_split(df, ID_COLUMNS, seed=seed),
        lambda df, seed: with_folds(df, 3, ID_COLUMNS, seed),
    ],
    ids=["fraction", "exact", "balance", "split", "folds"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    df = make_labelled_df(spark, 50, 450)
    sampled_df = draw(df, 1)
    assert "Exchange" not in get_executed_plan(sampled_df)
    assert to_sorted_rows(sampled_df) == to_sorted_rows(
        draw(df.orderBy("id", ascending=False).repartition(3), 1)
    )
    assert to_sorted_rows(sampled_df) != to_sorted_rows(draw(df, 2))


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (9, 9), (10, 10), (11, 10)]
)
def test_exact_sample_has_requested_size_capped_at_row_count(spark, size, expected):
    assert sample_exactly(spark.range(10), size, ID_COLUMNS).count() == expected


def test_exact_sample_has_requested_size_on_large_input(spark):
    assert (
        sample_exactly(spark.range(6_000_000), 2_345_678, ID_COLUMNS).count()
        == 2_345_678
    )


def test_bernoulli_sample_keeps_about_ten_percent_of_each_large_group(spark, data):
    sample = samples.bernoulli_sample(spark, data).toArrow()
    assert_same_rows(
        sample,
        run_duckdb_query(
            "SELECT * FROM txn_history SEMI JOIN kept USING (txn_id)", data, kept=sample
        ),
    )
    history = read_history(spark, data).toArrow()
    for column in ("type", "isFraud"):
        sample_counts = Counter(sample[column].to_pylist())
        for value, size in Counter(history[column].to_pylist()).items():
            assert size < 1000 or abs(
                sample_counts[value] - size / 10
            ) <= 1.5 * math.sqrt(size)


def test_legitimate_rows_are_sampled_uniformly_across_ids(spark, data):
    legitimate_ids, fraud_ids = (
        ids(
            run_duckdb_query(
                f"SELECT txn_id FROM txn_history WHERE isFraud = {label}", data
            )
        )
        for label in (0, 1)
    )
    exact_ids = ids(samples.exact_sample(spark, data).toArrow())
    balanced_ids = ids(samples.undersample_majority(spark, data).toArrow())
    assert len(exact_ids) == 812
    assert len(balanced_ids) == 2 * len(fraud_ids) and set(fraud_ids) <= set(
        balanced_ids
    )
    for sampled_ids, size in ((exact_ids, 812), (balanced_ids, len(fraud_ids))):
        quartile_counts = count_per_quartile(sampled_ids, legitimate_ids)
        assert sum(quartile_counts) == size
        assert all(
            abs(count - size / 4) <= 2 * math.sqrt(size) for count in quartile_counts
        )


def test_balancing_keeps_all_legitimate_rows_when_they_are_the_minority(spark):
    assert balance_labels(make_labelled_df(spark, 5, 3), ID_COLUMNS).count() == 8


def test_balancing_raises_without_fraud_rows(spark):
    with pytest.raises(MissingLabelError, match="fraud"):
        balance_labels(make_labelled_df(spark, 0, 3), ID_COLUMNS)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 812, 1: 812}, {0: 163, 1: 162}),
        ({0: 1, 1: 3}, {0: 0, 1: 1}),
        ({0: 93, 1: 8}, {0: 19, 1: 2}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_split_allocates_test_rows_by_largest_remainder(spark, sizes, quotas):
    assert allocate_test_sizes(sizes, Fraction(1, 5)) == quotas
    split_rows = with_split(
        make_labelled_df(spark, sizes.get(1, 0), sizes.get(0, 0)), ID_COLUMNS
    ).collect()
    assert len(split_rows) == sum(sizes.values())
    assert Counter(row.isFraud for row in split_rows if row.split == "test") == Counter(
        quotas
    )


def test_stratified_split_covers_labelled_history_uniformly(spark, data):
    split_df = samples.stratified_split(spark, data)
    assert_same_rows(
        split_df.drop("split"),
        run_duckdb_query(
            "SELECT txn_id, isFraud FROM txn_history WHERE isFraud IN (0, 1)", data
        ),
    )
    all_ids = ids(split_df.toArrow())
    test_ids = ids(split_df.where("split = 'test'").toArrow())
    assert len(test_ids) == math.ceil(len(all_ids) / 5)
    assert all(
        abs(count - len(test_ids) / 4) <= 2 * math.sqrt(len(test_ids))
        for count in count_per_quartile(test_ids, all_ids)
    )


def test_folds_are_evenly_sized_within_each_label(spark):
    fold_counts = Counter(
        (row.isFraud, row.fold)
        for row in with_folds(make_labelled_df(spark, 2, 100), 3, ID_COLUMNS).collect()
    )
    assert fold_counts == {(0, 0): 33, (0, 1): 33, (0, 2): 34, (1, 1): 1, (1, 2): 1}


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_sample_means_stay_close_to_population_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    population = run_duckdb_query(
        f"SELECT * FROM {TRAINABLE_HISTORY}", data_dir
    ).to_pandas()
    features = {name: population[name] for name in FULL_FEATURES}
    features |= {
        f"type_{level}": (population.type == level) * 1.0
        for level in population.type.dropna().unique()
    }

    comparison_rows = exploration.sample_vs_population(spark, data_dir).collect()
    assert sorted((row.isFraud, row.feature) for row in comparison_rows) == sorted(
        (label, name) for label in (0, 1) for name in features
    )
    for row in comparison_rows:
        values = features[row.feature][population.isFraud == row.isFraud]
        tolerance = (
            4 * values.std() / math.sqrt(row.sample_rows)
            + 4 * np.ptp(values) / row.sample_rows
        )
        assert row.sample_rows == population.isFraud.sum()
        assert row.population_mean == pytest.approx(values.mean())
        assert row.sample_mean == pytest.approx(
            values.mean(), rel=1e-9, abs=0 if row.isFraud else tolerance
        )


def test_sample_is_empty_with_null_means_without_fraud_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, txn_history=[make_history_row(1, nameOrig=None, nameDest=None)]
    )
    comparison_df = exploration.sample_vs_population(spark, data_dir)
    assert len(to_sorted_rows(comparison_df)) == len(FULL_FEATURES) + 1
    assert set(
        comparison_df.select("isFraud", "sample_rows", "sample_mean").collect()
    ) == {(0, 0, None)}
