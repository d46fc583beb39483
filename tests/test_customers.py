"""Recommendations against a plain computation, and the repurchase model on customers with known habits.

All lines are made up for the tests.
"""

import datetime as dt
import glob
import json
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel

from tillroll import clean_lines
from tillroll.plans import customers
from tillroll.schema import REQUIRED_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)


def lines_of(spark, rows):
    """Clean lines from (invoice, code, quantity, date, customer)."""
    return clean_lines(spark.createDataFrame([(i, code, "Mug", q, day, "1", c, "France") for i, code, q, day, c in rows], SCHEMA))


def recommended(sold, n, neighbours):
    """Each customer's recommendations, from its set of codes."""
    buyers = Counter(code for codes in sold.values() for code in codes)
    both = Counter(pair for codes in sold.values() for pair in combinations(sorted(codes), 2))
    near = defaultdict(list)
    for (a, b), times in both.items():
        share = Decimal(repr(times / (buyers[a] * buyers[b]) ** 0.5)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        near[a].append((-share, b))
        near[b].append((-share, a))
    found = set()
    for customer, codes in sold.items():
        scores = Counter()
        for code in codes:
            for share, other in sorted(near[code])[:neighbours]:
                scores[other] -= share
        best = sorted((-s, c) for c, s in scores.items() if c not in codes)[:n]
        found |= {(customer, c, float(-s), rank) for rank, (s, c) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("at_once", [customers.PAIRS_AT_ONCE, 3])
def test_recommendations_equal_a_plain_computation(spark, monkeypatch, at_once):
    monkeypatch.setattr(customers, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(1)
    sold = {str(c): set(rng.sample([f"P{i:02}" for i in range(30)], rng.randint(1, 9))) for c in range(40)}
    sold["all"] = {f"P{i:02}" for i in range(30)}
    rows = [("1", code, "1", "x", c) for c, codes in sold.items() for code in codes]
    rows += [("2", f" {code.lower()} ", "3", "x", c) for _, code, _, _, c in rows[:50]]
    rows += [("3", "P01", "-1", "x", "0"), ("3", "P02", "1", "x", None), ("3", None, "1", "x", "0"), ("3", " ", "1", "x", "0"), ("3", "P03", "-1", "x", "new")]
    found = customers.customer_recommendations(lines_of(spark, rows), n=3, neighbours=4)
    assert {tuple(r) for r in found.collect()} == recommended(sold, 3, 4)


def test_no_sales_give_no_customers(spark, tmp_path):
    lines = lines_of(spark, [("1", "P", "-1", "1/1/2024 9:00", "1"), ("2", "P", "1", "1/1/2024 9:00", None)])
    assert customers.customer_recommendations(lines).count() == 0
    assert customers.customer_repurchase(lines, str(tmp_path)).count() == 0


def habitual_sales():
    """Regular customers buy every month, the others twice in early 2023 and some once more."""
    day = lambda n: (dt.date(2023, 1, 1) + dt.timedelta(n)).strftime("%-m/%-d/%Y 9:00")
    rows = [(f"{c}-{n}", "P", "1", day(n), f"r{c}") for c in range(30) for n in range(c, 700, 30)]
    return rows + [(f"o{c}-{n}", "P", "1", day(n), f"o{c}") for c in range(30) for n in (c, c + 40, 500 + 5 * c)[: 2 + (c % 5 == 0)]], day


def test_repurchase_scores(spark, tmp_path):
    rows, day = habitual_sales()
    found = {r.customer_id: (r.score, r.bought_again) for r in customers.customer_repurchase(lines_of(spark, rows), str(tmp_path)).collect()}
    assert len(found) == 60 and all(found[f"r{c}"] > (0.5, True) for c in range(30))
    assert sum(found[f"o{c}"][0] < 0.5 for c in range(30)) >= 24
    assert isinstance(PipelineModel.load(f"{tmp_path}/model"), PipelineModel)
    (report,) = glob.glob(f"{tmp_path}/quality/*.json")
    with open(report) as file:
        assert json.load(file)["pairs_in_order"] > 0.9

    # Other sales in the last 90 days, up to the same last day, change outcomes but no score.
    last = max(int(i.split("-")[1]) for i, *_ in rows)
    changed = [r for r in rows if int(r[0].split("-")[1]) <= last - 90] + [("x", "P", "9", day(last), "o1")]
    again = {r.customer_id: (r.score, r.bought_again) for r in customers.customer_repurchase(lines_of(spark, changed), str(tmp_path)).collect()}
    assert {c: s for c, (s, _) in again.items()} == {c: s for c, (s, _) in found.items()}
    assert [c for c, (_, bought) in again.items() if bought] == ["o1"]


def test_one_outcome_gives_even_scores(spark, tmp_path):
    lines = lines_of(spark, [("1", "P", "1", "1/1/2024 9:00", "1"), ("2", "P", "1", "9/1/2024 9:00", "2")])
    assert [tuple(r) for r in customers.customer_repurchase(lines, str(tmp_path)).collect()] == [("1", 0.5, False)]
