"""Root causes, misspelt labels, level shifts, sketches and table comparison, against plain
versions. All rows are made up for the tests but those of the data folders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import median

from pyspark.sql import functions as F

from costlens.operators.anomalies import score_daily_rows
from costlens.operators.costs import daily_cost_by_service
from costlens.operators.level_shifts import cost_level_shifts
from costlens.operators.line_items import allocate_labels
from costlens.operators.root_causes import anomaly_root_causes
from costlens.operators.spelling import label_spelling_groups
from costlens.sources.tables import resource_billing
from tests.compare import assert_same_rows, spark_rows
from tests.rows import billing, item


def _money(x) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def test_the_narrowest_cause_of_a_spike_is_named(spark):
    def day(n, *more):
        start = f"2026-01-{n:02d}T10:00:00Z"
        usual = [item(cost=5, start=start, sku=(sku, sku), labels=[("env", env)]) for sku in ("a", "b") for env in ("prod", "dev")]
        return usual + [item(start=start, **m) for m in more]

    one = day(9, {"cost": 90, "sku": ("b", "b"), "labels": [("env", "dev"), ("cc", "7")]})
    spread = day(9, *({"cost": 30, "sku": (f"s{i}", ""), "labels": [("env", "dev"), ("cc", str(i))]} for i in range(4)))
    found = [anomaly_root_causes(billing(spark, [r for n in range(1, 9) for r in day(n)] + last)).collect() for last in (one, spread)]
    assert [(r.sku_id, r.environment, r.cost_center, r.increase, r.cost_difference) for r, in found] == [("b", "dev", "7", 90.0, 90.0), (None, "dev", None, 120.0, 120.0)]


def test_root_causes_equal_a_plain_version(spark, sf0001):
    source = resource_billing(spark, sf0001)
    keys = ["usage_date", "project_id", "project_name", "service_description", "currency"]
    daily = score_daily_rows(daily_cost_by_service(source)).collect()
    first = lambda *values: tuple((v is not None, v) for v in values)
    series = defaultdict(list)
    for r in sorted(daily, key=lambda r: first(r.usage_date, r.project_name, r.currency)):
        series[r.project_id, r.service_description].append(r)
    items = defaultdict(list)
    for r in allocate_labels(source).select("*", F.expr("date(to_utc_timestamp(usage_start_time, current_timezone()))").alias("usage_date")).collect():
        net = (_money(r.cost) if r.cost is not None else 0) + sum(_money(c.amount) for c in r.credits or [] if c.amount is not None)
        day = (r.usage_date, r.project and r.project.id, r.project and r.project.name, r.service and r.service.description, r.currency)
        items[day].append(((r.sku and r.sku.id, r.environment, r.cost_center), net))
    want = []
    for rows in series.values():
        for at, r in enumerate(rows):
            if not r.is_anomaly:
                continue
            base = [x for x in rows[max(0, at - 7) : at] if x.net_cost is not None]
            now, before = defaultdict(Decimal), defaultdict(Decimal)
            for sums, days in ((now, [r]), (before, base)):
                for day in days:
                    for parts, net in items[tuple(day[k] for k in keys)]:
                        for n in (1, 2, 3):
                            for some in combinations(range(3), n):
                                if 0 not in some or parts[0] is not None:
                                    sums[some, tuple(parts[i] if i in some else None for i in range(3))] += net
            best = None
            for some, values in now.keys() | before.keys():
                more = (now[some, values] - before[some, values] / len(base)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                if more * 100 >= _money(r.cost_difference) * 80:
                    key = (-len(some), -more, [(v is None, v or "") for v in values])
                    best = min(best or (key, values, more), (key, values, more), key=lambda x: x[0])
            want.append((*(r[k] for k in keys), r.cost_difference, *(best[1] if best else (None,) * 3), float(best[2]) if best else None))
    assert want
    assert_same_rows(spark_rows(anomaly_root_causes(source)), want)


def _alike(a: str, b: str) -> bool:
    if a == b:
        return True
    digits = lambda t: [c for c in t if c.isdigit()]
    if min(len(a), len(b)) < 4 or digits(a) != digits(b):
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    bases = ["payments", "produção", "team1", "team2", "ops", "opps", "data platform"]
    values = set(bases) | {" ", "", "Ops ", "abcd", "abdc", "bcd"}
    for _ in range(60):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "P"])
        values.add("".join(text) + rng.choice(["", "", " "]))
    rows, carried = [], defaultdict(int)
    for value in sorted(values):
        for _ in range(rng.randint(1, 3)):
            rows.append(item(labels=[("Team", value), ("team", value), ("team", None), ("app", "one")]))
            carried[value] += bool(value.strip())
    kept, group = [v for v in carried if v.strip()], {}
    for v in kept:
        together = [g for g in set(map(id, group.values())) if any(_alike(v.strip().lower(), w.strip().lower()) for w, s in group.items() if id(s) == g)]
        merged = {v}.union(*(s for s in group.values() if id(s) in together))
        group.update(dict.fromkeys(merged, merged))
    want = []
    for v in kept:
        if len(group[v]) > 1:
            want.append(("team", v, min(group[v], key=lambda x: (-carried[x], x)), carried[v]))
    assert len({w[2] for w in want}) > 3
    assert_same_rows(spark_rows(label_spelling_groups(billing(spark, rows))), want)
    assert label_spelling_groups(billing(spark, [])).count() == 0


def _shifts(costs: list[int]) -> list[tuple[int, float, float]]:
    candidates = []
    for at in range(14, len(costs) - 13):
        before, after = costs[at - 14 : at], costs[at : at + 14]
        a, b = median(before), median(after)
        if abs(a - b) >= 20 and max(a, b) >= 2 * min(a, b):
            candidates.append((b > a, at, sum(abs(c - a) for c in before) + sum(abs(c - b) for c in after), a, b))
    groups = []
    for c in sorted(candidates):
        if groups and groups[-1][-1][0] == c[0] and c[1] - groups[-1][-1][1] < 14:
            groups[-1].append(c)
        else:
            groups.append([c])
    return sorted((best[1], best[3], best[4]) for g in groups for best in [min(g, key=lambda c: (c[2], c[1]))])


def test_level_shifts_are_found_and_spikes_are_not(spark):
    rng = random.Random(1)
    series = {
        "shift": [10] * 30 + [50] * 30, "spike": [10] * 30 + [500] * 6 + [10] * 30, "gaps": [40] * 20 + [0] * 20 + [40] * 20,
        **{f"noise{i}": [rng.choice([10, 11, 30, 60]) + 40 * (at // 20 % 2) for at in range(90)] for i in range(5)},
    }
    day = lambda at: dt.date(2026, 1, 1) + dt.timedelta(at)
    rows = [item(cost=c, start=f"{day(at)}T05:00:00Z", project=(name, name)) for name, costs in series.items() for at, c in enumerate(costs) if c]
    want = [(name, "Compute", "USD", day(at), float(a), float(b)) for name, costs in series.items() for at, a, b in _shifts(costs)]
    assert {w[0] for w in want} >= {"shift", "gaps"} and "spike" not in {w[0] for w in want}
    assert_same_rows(spark_rows(cost_level_shifts(billing(spark, rows))), want)
