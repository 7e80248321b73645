import pytest
from pyspark.sql.functions import map_keys
from pyspark.sql.types import BooleanType, IntegerType, StringType

from sluicebox.functions.json_values import (
    allow_duplicate_keys,
    parse_json_object,
    cast_variant,
)
from tests.compare import evaluate


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid_cases = {
        "{}": [],
        ' {"b": null, "a": [1]} ': ["a", "b"],
        '{"a": 1, "a": 2}': ["a"],
    }
    # Intentionally malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{'a': 1}",
        '{"a": NaN}',
        "{}{}",
    ]
    cases = valid_cases | dict.fromkeys([*malformed, "[]", "1", "null", "", None])
    allow_duplicate_keys(spark)
    assert (
        evaluate(spark, lambda text: map_keys(parse_json_object(text)), cases) == cases
    )


@pytest.mark.parametrize(
    ("data_type", "fitting"),
    [
        (IntegerType(), {"7": 7, "-7": -7}),
        (BooleanType(), {"true": True}),
        (
            StringType(),
            {'"7"': "7", '"true"': "true", '" \\u00e9\\n"': " é\n", '""': ""},
        ),
    ],
)
def test_cast_variant_returns_null_on_type_mismatch(spark, data_type, fitting):
    values = [
        "7",
        '"7"',
        "7.5",
        "true",
        '"true"',
        "2147483648",
        "1" * 40,
        "null",
        "[7]",
        "{}",
    ]
    cases = {
        f'{{"k": {text}}}': value
        for text, value in (dict.fromkeys(values) | fitting).items()
    }
    actual = evaluate(
        spark, lambda text: cast_variant(parse_json_object(text)["k"], data_type), cases
    )
    assert actual == cases
