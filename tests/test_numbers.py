from decimal import Decimal

from tests.conftest import rows
from tidewater.operators import numbers


def values(spark, *vs):
    return spark.createDataFrame([(v,) for v in vs], "value int")


def test_small_examples(spark):
    df = values(spark, 1, 2, 3, 4, 5)
    assert rows(numbers.sum_incremented(df, "value")) == [(20,)]
    assert rows(numbers.sum_values(df, "value")) == [(15,)]
    check = rows(numbers.sum_of_squares_check(numbers.squared_values(df, "value")))
    assert check == [(Decimal(55), Decimal(55), True)]
    assert sorted(rows(numbers.incremented_values(values(spark, 10, 20, 30, 33), "value"))) == [
        (10, 11), (20, 21), (30, 31), (33, 34)]


def test_no_32_bit_wrap(spark):
    df = values(spark, 46341, 2147483647, -2147483648, None)
    squares = sorted(rows(numbers.squared_values(df, "value")), key=lambda r: (r[0] is None, r[0] or 0))
    assert squares == [(-2147483648, 4611686018427387904, 4611686018427387904),
                       (46341, 2147488281, 2147488281),
                       (2147483647, 4611686014132420609, 4611686014132420609),
                       (None, None, None)]
    assert rows(numbers.sum_incremented(values(spark, 2147483647), "value")) == [(2147483648,)]
    total = rows(numbers.sum_of_squares_check(numbers.squared_values(df, "value")))[0]
    assert total[0] == total[1] == Decimal(4611686018427387904 + 2147488281 + 4611686014132420609)
    assert total[2] is True


def test_empty_and_null_inputs(spark):
    empty = values(spark, None).where("value is not null")
    assert rows(numbers.sum_values(empty, "value")) == [(None,)]
    assert rows(numbers.sum_incremented(values(spark, None), "value")) == [(None,)]
    assert rows(numbers.sum_of_squares_check(numbers.squared_values(empty, "value"))) == [(None, None, True)]


def test_native_square_has_no_python_step(spark):
    from tidewater.operators.joins import physical_plan
    plan = physical_plan(numbers.sum_values(values(spark, 1), "value"))
    assert "EvalPython" not in plan
    assert "ArrowEvalPython" in physical_plan(numbers.squared_values(values(spark, 1), "value"))


def test_square_operators_append_columns(spark):
    df = numbers.square_with_udf(numbers.square_native(values(spark, 3, None), "value"), "value")
    assert df.columns == ["value", "value_squared_with_function", "value_squared_with_udf"]
    assert sorted(rows(df), key=str) == sorted([(3, 9, 9), (None, None, None)], key=str)
