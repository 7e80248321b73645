from sluicebox.operators.profiles import profile_columns, find_unicode_variants
from tests.compare import rows

SCHEMA = "text string, s struct<n: int, note: string>"


def test_struct_fields_are_profiled_individually(spark):
    data = [("", (1, None)), ("\U0001f600é", (1, None)), (None, None), ("", (2, None))]
    assert rows(profile_columns(spark.createDataFrame(data, SCHEMA))) == [
        ("s.n", 4, 1, 2, None, None),
        ("s.note", 4, 4, 0, 0, None),
        ("text", 4, 1, 2, 2, 3),
    ]


def test_empty_table_profile_includes_all_columns(spark):
    profile_df = profile_columns(spark.createDataFrame([], SCHEMA))
    assert rows(profile_df, "column_name", "row_count") == [
        ("s.n", 0),
        ("s.note", 0),
        ("text", 0),
    ]


def test_reports_only_values_changed_by_unicode_normalization(spark):
    data = [("é", "ﬁ"), ("é", None), ("é", "Å"), ("E", "é")]
    variants_df = find_unicode_variants(
        spark.createDataFrame(data, "a string, b string"), ["a", "b"]
    )
    assert rows(variants_df) == [("a", "é", 2, 3, 2), ("b", "Å", 1, 1, 1)]
