"""Compare exact quantiles with NumPy, both when computed directly and with bracket narrowing."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from firstbell.operators import quantiles
from firstbell.operators.joins import MAX_BROADCAST_ROWS
from firstbell.operators.quantiles import Quantile, median_of, aggregate_with_quantiles
from firstbell.scratch import checkpoint
from tests.support import assert_same_rows

FRACTIONS = (0.0, 0.01, 0.5, 0.75, 1.0)
QUANTILE_SPECS = {
    f"q{index}": Quantile("value", fraction) for index, fraction in enumerate(FRACTIONS)
}


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = np.random.default_rng(3)
    return {
        "long tails": rng.standard_cauchy(40_001),
        "tight cluster": np.concatenate([1 + rng.random(20_000) * 1e-9, [-1e12, 1e12]]),
        "mostly tied": np.concatenate([np.zeros(9_000), rng.normal(size=3_000)]),
        "gap at the middle": np.repeat([-7.0, 9.0], 2_000),
        "constant": np.full(50, 0.1),
        "three": np.array([1.0, 2.0, 10.0]),
        "one": np.array([4.0]),
        None: np.arange(10.0),
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    pandas_df = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    nulls_df = spark.sql("VALUES ('three', double(NULL)), ('no values', NULL)")
    return checkpoint(
        spark.createDataFrame(pandas_df, "name string, value double")
        .union(nulls_df)
        .repartition(7)
    )


@pytest.mark.parametrize("max_values", [quantiles.MAX_VALUES_IN_MEMORY, 1_000, 2])
def test_grouped_quantiles_are_exact(rows, groups, max_values):
    expected = [
        (name, len(values), *map(float, np.quantile(values, FRACTIONS)))
        for name, values in groups.items()
    ]
    expected.append(("no values", 0, *[None] * len(FRACTIONS)))
    assert_same_rows(
        aggregate_with_quantiles(
            rows, ["name"], {"n": count("value"), **QUANTILE_SPECS}, max_values
        ),
        expected,
    )


def test_bracket_narrowing_matches_direct_computation_exactly(rows):
    assert (
        aggregate_with_quantiles(rows, [], QUANTILE_SPECS, max_values=20).collect()
        == aggregate_with_quantiles(rows, [], QUANTILE_SPECS).collect()
    )


@pytest.mark.parametrize("max_values", [1_000, 50])
def test_bracket_size_does_not_exceed_max_values(rows, max_values):
    bracketed_df = quantiles._with_brackets(
        rows, ["name"], {"middle": median_of("value")}, max_values
    )
    in_bracket_df = bracketed_df.where(
        "value > _brackets.middle.low AND value < _brackets.middle.high"
    )
    assert (
        in_bracket_df.groupBy("name").count().agg(F.max("count")).first()[0]
        <= max_values
    )


def test_sketches_merge_correctly_across_many_sorted_partitions(spark):
    squares_df = spark.range(3_000_000, numPartitions=600).selectExpr(
        "double(id * id) AS value"
    )
    expected = np.quantile(np.arange(3_000_000.0) ** 2, FRACTIONS)
    assert_same_rows(
        aggregate_with_quantiles(squares_df, [], QUANTILE_SPECS), [map(float, expected)]
    )


def test_handles_group_count_above_broadcast_limit(spark):
    group_count = MAX_BROADCAST_ROWS + 1
    df = spark.range(6 * group_count).selectExpr(
        "id div 6 AS name", "double(id) AS value"
    )
    medians_df = aggregate_with_quantiles(
        df, ["name"], {"middle": median_of("value")}, max_values=5
    )
    assert medians_df.where("middle = 6 * name + 2.5").count() == group_count


def test_raises_when_quantile_is_outside_bracket(rows):
    with pytest.raises(PySparkException, match="missed its 0.5 quantile"):
        rows.agg(
            quantiles._exact_quantile_in_bracket(
                median_of("value"), lit(50.0), lit(60.0)
            )
        ).collect()


def test_global_aggregation_of_empty_input_returns_one_row(rows):
    assert_same_rows(
        aggregate_with_quantiles(
            rows.limit(0), [], {"n": count("*"), "middle": median_of("value")}
        ),
        [(0, None)],
    )
