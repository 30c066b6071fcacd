"""Groups of meters by the shape of their load."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from loadcast.plans import queries as q
from loadcast.plans.load_shapes import shape_groups


def check_groups(rows, groups: int) -> None:
    members = defaultdict(list)
    for r in rows:
        assert (r["shape"] is None) == (r["group_no"] is None) == (r["distance"] is None)
        if r["shape"]:
            members[r["group_no"]].append(r)
    assert sorted(members) == list(range(1, groups + 1))
    order = [(-len(m), min(r["meter_id"] for r in m)) for _, m in sorted(members.items())]
    assert order == sorted(order)
    centres = {g: [sum(x) / len(m) for x in zip(*[r["shape"] for r in m])] for g, m in members.items()}
    for g, found in members.items():
        for r in found:
            assert math.isclose(r["distance"], math.dist(r["shape"], centres[g]), abs_tol=1e-6)
            assert all(r["distance"] <= math.dist(r["shape"], c) + 1e-6 for c in centres.values())
    assert all(n == 1 for n in Counter(s for s, _ in {(tuple(r["shape"]), r["group_no"]) for r in rows if r["shape"]}).values())


def test_meters_lie_in_the_nearest_group(spark):
    draw = random.Random(3)
    shapes = [[draw.gauss(i % 5, 0.4) for _ in range(48)] for i in range(150)]
    rows = [(i, "A", shapes[i % 150]) for i in range(220)] + [(1000, "B", None)]
    meters = spark.createDataFrame(rows, "meter_id long, building_code string, shape array<double>")
    check_groups(shape_groups(meters).collect(), 8)
    few = meters.where("meter_id in (1, 2, 3, 151, 1000)")
    got = {r["meter_id"]: r["group_no"] for r in shape_groups(few).collect()}
    assert got == {1: 1, 151: 1, 2: 2, 3: 3, 1000: None}
    assert [r["group_no"] for r in shape_groups(meters.where("shape is null")).collect()] == [None]


def test_groups_of_the_tables(spark, sf01):
    rows = q.meter_load_shape_groups(spark, sf01).collect()
    shapes = {tuple(r["shape"]) for r in rows if r["shape"]}
    assert all(len(s) == 48 and math.isclose(sum(s), 48) for s in shapes)
    check_groups(rows, min(8, len(shapes)))
