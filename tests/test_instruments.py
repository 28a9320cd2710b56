"""Instrument merge against a literal row-by-row replay, plus the conflict cases."""

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators import instruments as ins

LIST_SCHEMA = "list_date date, row_no bigint, company_name string, industry string, symbol string, series string, isin_code string"
REG_SCHEMA = "id bigint, company_name string, industry string, symbol string, series string, isin_code string"


def replay(existing, rows):
    """Insert-if-free, one row at a time in list order: the definition of the merge."""
    syms = {r[3] for r in existing}
    isins = {r[5] for r in existing}
    next_id = max((r[0] for r in existing), default=0)
    out = list(existing)
    rejected = []
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        ld, rn, name, ind_, sym, ser, isin = r
        if None in (name, ind_, sym, ser, isin):
            rejected.append((ld, rn, sym, isin, "null_field"))
        elif sym in syms:
            rejected.append((ld, rn, sym, isin, "symbol_taken"))
        elif isin in isins:
            rejected.append((ld, rn, sym, isin, "isin_taken"))
        else:
            next_id += 1
            out.append((next_id, name, ind_, sym, ser, isin))
            syms.add(sym)
            isins.add(isin)
    return out, rejected


def run_merge(spark, existing, rows):
    e = spark.createDataFrame(existing, REG_SCHEMA)
    lists = spark.createDataFrame(rows, LIST_SCHEMA)
    merged = sorted(tuple(r) for r in ins.merge_instruments(e, lists).collect())
    conflicts = sorted(tuple(r) for r in ins.instrument_conflicts(e, lists).collect())
    return merged, conflicts, e, lists


def lst(n, sym, isin, d=date(2024, 1, 1), name="Co"):
    return (d, n, name, "Ind", sym, "EQ", isin)


def test_conflict_rules(spark):
    existing = [(1, "Alpha", "Ind", "A", "EQ", "I1")]
    rows = [lst(1, "A", "I9"), lst(2, "Z", "I1"), lst(3, "B", "I2"), lst(4, "C", "I2"), lst(5, "C", "I3")]
    merged, conflicts, _, _ = run_merge(spark, existing, rows)
    assert [(r[3], r[5]) for r in merged] == [("A", "I1"), ("B", "I2"), ("C", "I3")]
    assert [r[0] for r in merged] == [1, 2, 3]
    assert [(r[1], r[4]) for r in conflicts] == [(1, "symbol_taken"), (2, "isin_taken"), (4, "isin_taken")]


def test_copies_and_nulls(spark):
    rows = [lst(1, "A", "I1"), lst(1, "A", "I1"), (date(2024, 1, 1), 2, None, "Ind", "B", "EQ", "I2"), lst(3, "B", "I2")]
    merged, conflicts, _, _ = run_merge(spark, [], rows)
    assert [(r[0], r[3]) for r in merged] == [(1, "A"), (2, "B")]
    assert sorted(r[4] for r in conflicts) == ["null_field", "symbol_taken"]


def test_merging_again_adds_nothing(spark):
    existing = [(7, "Alpha", "Ind", "A", "EQ", "I1")]
    rows = [lst(1, "B", "I2"), lst(2, "C", "I3"), lst(1, "D", "I4", d=date(2024, 7, 1))]
    merged, _, _, lists = run_merge(spark, existing, rows)
    again = ins.merge_instruments(spark.createDataFrame(merged, REG_SCHEMA), lists).collect()
    assert sorted(tuple(r) for r in again) == merged


symbols = st.sampled_from(["A", "B", "C", "D", "a", "A ", None])
isins = st.sampled_from(["I1", "I2", "I3", "I4", None])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), symbols, isins), min_size=1, max_size=14))
def test_matches_row_by_row_replay(spark, picks):
    existing = [(3, "Alpha", "Ind", "A", "EQ", "I1")]
    rows = []
    for n, (d, sym, isin) in enumerate(picks):
        rows.append(lst(n, sym, isin, d=date(2024, 1 + d, 1)))
    merged, conflicts, _, _ = run_merge(spark, existing, rows)
    want_merged, want_rejected = replay(existing, rows)
    assert merged == sorted(want_merged)
    assert conflicts == sorted(want_rejected)
