import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import rfm
from orderlens.operators.chart_data import hierarchy_totals
from tests.conftest import data_dir

# Made-up users at the edges of the default bands; the segment and overall grade they must get.
EDGE_USERS = [
    (1, 1, 5, "300", "rfm_grade_AAA", "A"),
    (2, 14, 4, "299.999", "rfm_grade_ABB", "C"),
    (3, 15, 2, "50", "rfm_grade_BCB", "B"),
    (4, 50, 5, "999999", "rfm_grade_BAA", "A"),
    (5, 51, 1, "300", "rfm_grade_CCA", "B"),
    (6, 51, 5, "300", "rfm_grade_CAA", "C"),
    (7, 0, 5, "300", None, "C"),
    (8, 20, 3, "49.9995", None, "C"),
    (9, 1, 5, "1000000", None, "C"),
]


def edge_metrics(spark):
    return spark.createDataFrame([(u, r, f, Decimal(m)) for u, r, f, m, _, _ in EDGE_USERS],
                                 "user_id bigint, recency int, freq bigint, money decimal(28,4)")


def test_grades_segments_and_rules_on_band_edges(spark):
    graded = rfm.total_grade(rfm.rfm_grades(edge_metrics(spark)))
    got = {r.user_id: (r.seg, r.total_grade)
           for r in graded.select("user_id", rfm.segment_label().alias("seg"), "total_grade").collect()}
    assert got == {u: (s, g) for u, _, _, _, s, g in EDGE_USERS}


def test_treemap_keeps_null_leaf_apart_from_subtotal(spark):
    graded = rfm.total_grade(rfm.rfm_grades(edge_metrics(spark)))
    tree = {r.id: r for r in hierarchy_totals(rfm.rfm_segments(graded), ["total_grade", "rfm_gubun"],
                                              "grade_cnt").collect()}
    assert len(tree) == 11
    assert tree["total"].value == 9 and tree["total"].parent is None and tree["total"].depth == 0
    assert tree["total/C"].value == 5 and tree["total/C"].color == pytest.approx(2.2)
    assert tree["total/C/(ungraded)"].value == 3 and tree["total/C/(ungraded)"].depth == 2
    assert tree["total/C/(ungraded)"].parent == "total/C"


def test_overlapping_bands_are_rejected():
    with pytest.raises(ValueError):
        rfm.GradeBands.from_rows([("A", 1, 20, 5, 9, "1", "2"), ("B", 15, 50, 1, 4, "3", "4")])


def test_metrics_count_distinct_orders_and_repeated_lines(spark):
    t = dt.datetime
    orders = spark.createDataFrame(
        [(1, 7, t(2016, 10, 30, 23, 59)), (1, 7, t(2016, 10, 30, 23, 59)), (2, 7, t(2016, 11, 2, 1)),
         (3, 8, t(2016, 9, 1)), (4, 9, t(2016, 9, 1))],
        "order_id bigint, user_id bigint, order_time timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, Decimal("10")), (1, None), (2, Decimal("-1")), (3, None), (5, Decimal("4"))],
        "order_id bigint, prod_revenue decimal(18,4)")
    got = {r.user_id: (r.max_ord_date, r.recency, r.freq, r.money)
           for r in rfm.rfm_metrics(orders, lines, "2016-11-01").collect()}
    assert got == {7: (dt.date(2016, 11, 2), -1, 2, Decimal("19")), 8: (dt.date(2016, 9, 1), 61, 1, None)}


def test_band_fit_positions(spark):
    got = {(r.metric, r.position): r.users for r in rfm.band_fit(edge_metrics(spark)).collect()}
    assert got[("recency", "below")] == 1 and got[("money", "between")] == 1
    assert got[("money", "above")] == 1
    assert sum(v for (m, _), v in got.items() if m == "freq") == len(EDGE_USERS)


def test_overall_grade_of_every_label(spark):
    """Each of the 27 labels, written out, so that a changed rule shows."""
    a, b = {"AAA", "ABA", "BAA"}, {"BAB", "BBB", "BCB", "CAB", "CBB", "CCA"}
    labels = [r + f + m for r in "ABC" for f in "ABC" for m in "ABC"]
    graded = spark.createDataFrame([tuple(x) for x in labels], "recency_grade string, freq_grade string, money_grade string")
    found = {r.recency_grade + r.freq_grade + r.money_grade: r.total_grade for r in rfm.total_grade(graded).collect()}
    assert found == {x: "A" if x in a else "B" if x in b else "C" for x in labels}


def test_grades_at_every_band_edge(spark):
    """The first and last value of each band and their neighbours, so that a changed limit shows."""
    edges = {"recency": {0: None, 1: "A", 14: "A", 15: "B", 50: "B", 51: "C", 99999: "C", 100000: None},
             "freq": {0: None, 1: "C", 2: "C", 3: "B", 4: "B", 5: "A", 9999: "A", 10000: None},
             "money": {"-0.0001": None, "0": "C", "49.999": "C", "49.9991": None, "50": "B", "299.999": "B",
                       "299.9991": None, "300": "A", "999999": "A", "999999.0001": None}}
    for metric, grades in edges.items():
        rows = spark.createDataFrame([(str(x),) for x in grades], "x string").selectExpr(
            *[f"CAST({'x' if name == metric else '1'} AS {kind}) AS {name}"
              for name, kind in (("recency", "int"), ("freq", "bigint"), ("money", "decimal(28,4)"))])
        found = [r[f"{metric}_grade"] for r in rfm.rfm_grades(rows).collect()]
        assert found == list(grades.values()), metric


def test_long_band_tables_are_refused(spark):
    bands = spark.range(rfm.MOST_BANDS + 1).selectExpr("'A' AS grade", "id AS low", "id AS high")
    with pytest.raises(ValueError, match="band table"):
        rfm.attach_band(spark.range(1), "id", bands, "low", "high")
