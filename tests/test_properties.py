"""Laws of the analyses on random small order sets, against brute-force Python."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.functions.bins import round_widths
from orderlens.operators import cycles
from orderlens.operators.chart_data import histogram
from tests.conftest import assert_rows_equal

BASE = dt.date(2024, 1, 1)

# Orders: (order_id, customer, day offset); a few customers, NULL among them, and
# repeated rows so that same-day ties and identical copies occur.
order_rows = st.lists(
    st.tuples(st.integers(1, 40), st.sampled_from(["a", "b", " a", None]), st.integers(0, 60)),
    min_size=0, max_size=40,
).map(lambda rows: rows + rows[: len(rows) // 4])

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def frame(spark, rows):
    data = [(oid, c, BASE + dt.timedelta(days=d)) for oid, c, d in rows]
    return spark.createDataFrame(data, "order_id bigint, customer_id string, order_date date"), data


def brute_gaps(data):
    by = defaultdict(list)
    for oid, c, d in data:
        by[c].append((d, oid))
    out = []
    for c, rows in by.items():
        rows.sort()
        for (d0, _), (d1, oid) in zip(rows, rows[1:]):
            out.append((oid, c, d1, (d1 - d0).days))
    return out, by


@SETTINGS
@given(order_rows)
def test_gaps_equal_brute_force_and_laws(spark, rows):
    df, data = frame(spark, rows)
    got = [tuple(r) for r in cycles.order_gaps(df.repartition(3)).collect()]
    expected, by = brute_gaps(data)
    assert_rows_equal(got, expected)
    assert len(got) == len(data) - len(by)
    for c, hist in by.items():
        days = [d for d, _ in hist]
        assert sum(g for _, cc, _, g in got if cc == c) == (max(days) - min(days)).days


@SETTINGS
@given(order_rows, st.integers(0, 60))
def test_cycle_is_truncated_mean_gap(spark, rows, since):
    df, data = frame(spark, rows)
    cutoff = BASE + dt.timedelta(days=since)
    got = {r.customer_id: (r.diff, r.purchasing_cycle)
           for r in cycles.purchase_cycle(df, since=cutoff).collect()}
    by = defaultdict(list)
    for _, c, d in data:
        if d >= cutoff:
            by[c].append(d)
    expected = {c: ((max(v) - min(v)).days, (max(v) - min(v)).days // (len(v) - 1))
                for c, v in by.items() if len(v) >= 2}
    assert got == expected


@SETTINGS
@given(order_rows)
def test_profile_cycle_never_exceeds_longest_gap(spark, rows):
    df, data = frame(spark, rows)
    gaps, _ = brute_gaps(data)
    longest = defaultdict(lambda: None)
    for _, c, _, g in gaps:
        longest[c] = g if longest[c] is None else max(longest[c], g)
    for r in cycles.customer_order_profile(df).collect():
        assert r.max_gap_days == longest[r.customer_id]
        if r.purchasing_cycle is not None:
            assert r.purchasing_cycle <= r.max_gap_days


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-500, 5000)), max_size=60), st.integers(2, 120))
def test_histogram_laws(spark, values, nbins):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    bins = sorted(tuple(r) for r in histogram(df, "v", nbins).collect())
    present = [v for v in values if v is not None]
    if not present:
        assert bins == []
        return
    w = next(x for x in round_widths() if max(present) // x - min(present) // x + 1 <= nbins)
    assert len(bins) <= nbins and all(b[1] - b[0] == w for b in bins)
    assert all(a[1] == b[0] for a, b in zip(bins, bins[1:]))
    assert sum(b[2] for b in bins) == len(present)
    for start, end, n in bins:
        assert n == sum(start <= v < end for v in present)


@SETTINGS
@given(st.lists(st.integers(-1000, 100000), min_size=12, max_size=12),
       st.lists(st.one_of(st.none(), st.integers(0, 5000)), min_size=12, max_size=12))
def test_december_year_to_date_equals_moving_sum_in_a_full_year(spark, this_year, last_year):
    from decimal import Decimal

    from orderlens.operators.sales import z_chart
    rows = [(dt.date(2023, m + 1, 1), Decimal(v)) for m, v in enumerate(this_year)]
    rows += [(dt.date(2022, m + 1, 1), Decimal(v)) for m, v in enumerate(last_year) if v is not None]
    df = spark.createDataFrame(rows, "month_day date, sum_amount decimal(28,4)")
    dec = z_chart(df, year="2023").where("year_month = '202312'").first()
    assert dec.acc_amount == dec.year_ma_amount == sum(this_year)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 120), st.integers(1, 12),
                          st.one_of(st.none(), st.decimals(-10, 2000, places=3))), max_size=30))
def test_segment_counts_and_tree_root_equal_graded_users(spark, users):
    from orderlens.operators import rfm
    from orderlens.operators.chart_data import hierarchy_totals
    df = spark.createDataFrame([(i, r, f, m) for i, (r, f, m) in enumerate(users)],
                               "user_id bigint, recency int, freq bigint, money decimal(28,4)")
    segments = rfm.rfm_segments(rfm.total_grade(rfm.rfm_grades(df)))
    assert sum(r.grade_cnt for r in segments.collect()) == len(users)
    tree = {r.id: r.value for r in hierarchy_totals(segments, ["total_grade", "rfm_gubun"], "grade_cnt").collect()}
    assert tree.get("total", 0) == len(users)


@SETTINGS
@given(st.integers(12, 40), st.integers(0, 11), st.lists(st.integers(-100, 10000), min_size=40, max_size=40))
def test_row_and_calendar_comparisons_agree_without_missing_months(spark, months, start, amounts):
    from decimal import Decimal

    from orderlens.operators.sales import yoy_sales, z_chart
    rows = [(dt.date(2020 + (start + i) // 12, (start + i) % 12 + 1, 1), Decimal(amounts[i])) for i in range(months)]
    df = spark.createDataFrame(rows, "month_day date, sum_amount decimal(28,4)")
    by_rows = sorted(tuple(r) for r in yoy_sales(df).collect())
    by_calendar = sorted(tuple(r) for r in yoy_sales(df, calendar=True).collect())
    assert by_rows == by_calendar and len(by_rows) == months - 12
    assert sorted(tuple(r) for r in z_chart(df).collect()) == sorted(tuple(r) for r in z_chart(df, calendar=True).collect())
