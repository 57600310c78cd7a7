"""The normal-form audit equals a count over every pair of columns."""

from itertools import combinations

import pytest

from pitchline.plans import curated, normal_form
from pitchline.schemas import CURATED_SCHEMAS


def _brute(rows: list[tuple], names: list[str]) -> dict:
    out, rows = {}, set(rows)
    for n in (1, 2):
        for det in combinations(range(len(names)), n):
            groups: dict = {}
            for r in rows:
                groups.setdefault(tuple(r[i] for i in det), []).append(r)
            key = all(len(g) == 1 for g in groups.values())
            for dep in set(range(len(names))) - set(det):
                bad = sum(len({r[dep] for r in g}) > 1 for g in groups.values())
                out[tuple(names[i] for i in det), names[dep]] = (bad, bad == 0, key)
    return out


def _found(df) -> dict:
    rows = df.collect()
    out = {(tuple(r.determinant), r.dependent): (r.violations, r.holds, r.is_key) for r in rows}
    assert len(out) == len(rows)
    return out


def test_audit_equals_brute_force(spark, odd):
    audit = normal_form.normal_form_audit(spark, odd).persist()
    for name in CURATED_SCHEMAS:
        table = getattr(curated, f"curated_{name}")(spark, odd)
        assert _found(audit.where(audit.table_name == name)) == _brute([tuple(r) for r in table.collect()], table.columns)
    audit.unpersist()


@pytest.mark.parametrize("rows", [[], [(1, "a", 1.0), (1, "a", 1.0), (2, "A", 1.0), (2, "a ", 2.0)]])
def test_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "x int, y string, z double")
    assert _found(normal_form.dependencies(df, "t")) == _brute(rows, df.columns)


def test_texts_are_grouped_without_sorting_and_pairs_with_a_key_not_at_all(spark):
    rows = spark.createDataFrame([(i, f"n{i % 7}", i % 3, "é" if i % 2 else "e") for i in range(40)], "id int, name string, n int, mark string")
    found = normal_form.dependencies(rows, "t")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Expand") == 1
    assert _found(found) == _brute([tuple(r) for r in rows.collect()], rows.columns)
