"""Column profiles of tables with columns of several types."""

from __future__ import annotations

from staylens.operators.profile import cardinality_profile


def test_distinct_values_of_every_type_without_a_row_per_cell(spark):
    rows = spark.createDataFrame(
        [(i % 7 if i % 5 else None, "a " if i % 2 else "a", [0.0, 1.5, float("nan")][i % 3], None, i) for i in range(200)],
        "small int, text string, real double, none int, `wide.id` long").repartition(3)
    found = cardinality_profile(rows)
    assert {tuple(r) for r in found.collect()} == {("small", 7), ("text", 2), ("real", 3), ("none", 0), ("wide.id", 200)}
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
