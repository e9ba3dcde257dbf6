"""Campaign plans, their effect and survival curves on hand-made rows."""

import datetime as dt
import random
from hashlib import md5

import pytest

from lapsewise.operators.campaign import campaign_effect, cheapest_threshold, plan_campaign
from lapsewise.operators.survival import survival_curve

SCORES = "run_date date, model string, customer_key long, p_churn double, is_churner boolean"
OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 4, 1)


def test_the_threshold_is_the_cheapest_of_all(spark):
    r = random.Random(5)
    rows = [(round(r.random(), 2), r.random() < 0.4) for _ in range(300)]
    past = spark.createDataFrame([(OLD, "gb", i, p, c) for i, (p, c) in enumerate(rows)], SCORES)
    for miss, contact in ((5, 1), (1, 1), (1, 5), (0, 1), (1, 0)):
        cost = lambda t: sum(miss if c else 0 for p, c in rows if p <= t) + sum(
            0 if c else contact for p, c in rows if p > t)
        best = min({0.0, *(p for p, _ in rows)}, key=lambda t: (cost(t), -t))
        assert cheapest_threshold(past, miss, contact) == best
    assert cheapest_threshold(past.limit(0), 5, 1) is None


def test_a_plan_takes_the_newest_run_and_sets_a_control_group_aside(spark):
    new = [(NEW, "gb", k, 0.5 + k / 1000, None) for k in range(400)]
    odd = [(NEW, "gb", 1, 0.99, None), (NEW, "gb", 900, 0.46, None), (NEW, "gb", 901, None, None),
           (dt.date(2024, 7, 1), "lr", 902, 0.9, None), (OLD, "gb", 903, 0.9, None)]
    plan = {r["customer_key"]: r for r in plan_campaign(spark.createDataFrame(new + odd, SCORES)).collect()}
    assert plan.keys() == set(range(400))
    assert plan[1]["p_churn"] == 0.99 and {r["threshold"] for r in plan.values()} == {0.46}
    drawn = lambda k: int(md5(f"42:2024-04-01:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.1
    assert all(r["is_control"] == drawn(k) for k, r in plan.items())
    assert plan_campaign(spark.createDataFrame([], SCORES)).count() == 0


def test_the_effect_is_the_difference_to_the_control_group(spark):
    rows = ([("a", False, i < 2) for i in range(10)] + [("a", True, i < 3) for i in range(5)]
            + [(None, False, True)])
    schema = "segment string, is_control boolean, observed_churner boolean"
    found = {r["segment"]: r for r in campaign_effect(spark.createDataFrame(rows, schema)).collect()}
    margin = 1.96 * (0.2 * 0.8 / 10 + 0.6 * 0.4 / 5) ** 0.5
    assert tuple(found["a"])[1:] == pytest.approx((10, 5, 0.2, 0.6, 0.4, 0.4 - margin, 0.4 + margin))
    assert tuple(found["missing"])[1:] == (1, 0, 1.0, None, None, None, None)
    assert tuple(found[None])[1:5] == pytest.approx((11, 5, 3 / 11, 0.6))
    unknown = campaign_effect(spark.createDataFrame([("a", False, None), ("a", True, None)], schema)).collect()
    assert all(tuple(r)[1:] == (1, 1, None, None, None, None, None) for r in unknown) and len(unknown) == 2


def test_active_customers_count_as_long_as_they_were_seen(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    # Customers 1 and 2 churned after 10 days, 3 came back, 4 is active still, 5 left last.
    spells = [(1, 1, 0, 10, None), (2, 1, 5, 15, None), (3, 1, 0, 0, 100), (3, 2, 100, 190, None),
              (4, 1, 180, 195, None), (5, 1, 0, 109, None), (6, 1, 0, 110, None)]
    spells = spark.createDataFrame([(k, n, day(a), day(b), w) for k, n, a, b, w in spells],
                                   "customer_key long, spell_no int, start_date date, end_date date, days_away int")
    groups = spark.createDataFrame([(k, "web") for k in range(1, 9)], "customer_key long, channel string")
    curve = survival_curve(spells, groups, day(200)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in curve] == [("web", 0, 6, 1), ("web", 10, 5, 2), ("web", 109, 2, 1)]
    assert [r["survival"] for r in curve] == pytest.approx([5 / 6, 5 / 6 * 3 / 5, 5 / 6 * 3 / 5 / 2])
