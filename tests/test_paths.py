"""Flow paths solved tile by tile against plain walks, with tiles far smaller than the paths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.functions import codes
from rillflow.operators import flow, jump, paths

W, H = 13, 11


def random_graph(seed, straight):
    """Cells of a grid with holes, each flowing to a neighbour or nowhere; cycles happen."""
    rng = np.random.default_rng(seed)
    cells = {(x, y) for x in range(W) for y in range(H) if rng.random() > 0.05}
    down = {}
    for x, y in cells:
        dx, dy = codes.CODE_OFFSETS[int(rng.choice([7, 8, 1]) if rng.random() < straight else rng.integers(1, 9))]
        down[x, y] = (x + dx, y + dy) if (x + dx, y + dy) in cells and rng.random() > 0.02 else None
    return down


def walk(down, start):
    """Cells of a path; None at its end when it runs in a circle."""
    path, seen = [start], {start}
    while (nxt := down[path[-1]]) is not None:
        if nxt in seen:
            return [*path, None]
        path.append(nxt)
        seen.add(nxt)
    return path


@pytest.fixture(params=[(1, 1.0, 3), (2, 0.9, 3), (3, 0.6, 4), (4, 1.0, 256)], ids=str)
def case(spark, request):
    seed, straight, tile = request.param
    down = random_graph(seed, straight)
    cell = lambda p: None if p is None else p[1] * W + p[0]
    step = lambda a, b: 0.0 if b is None else float(np.hypot(a[0] - b[0], a[1] - b[1]))
    rows = [(f"g{g}", cell(p), *p, cell(q), step(p, q), (p[0] + p[1]) % 4 == g) for g in (0, 1) for p, q in down.items()]
    return down, step, tile, spark.createDataFrame(rows, "grid_id string, cell long, x long, y long, down long, step double, mark boolean")


def test_totals_match_plain_walks(case):
    down, step, tile, graph = case
    count, far, lost = dict.fromkeys(down, 0), dict.fromkeys(down, 0.0), set()
    for p in down:
        path = walk(down, p)
        if path[-1] is None:
            lost.add(p)
            continue
        length = 0.0
        for a, b in zip(path, [*path[1:], None]):
            count[a] += 1
            far[a] = max(far[a], length)
            length += step(a, b)
    got = paths.upstream_totals(graph.withColumn("one", F.lit(1.0)), {"n": "one"}, longest="step", tile=tile).collect()
    assert len(got) == 2 * len(down)
    for r in got:
        p = r["x"], r["y"]
        assert r["cell"] == p[1] * W + p[0]
        if p in lost:
            assert r["n"] is None and r["plen"] is None
        else:
            assert r["n"] == count[p] and r["plen"] == pytest.approx(far[p])


def test_first_marked_matches_plain_walks(case):
    down, step, tile, graph = case
    for r in paths.first_marked(graph, "mark", "step", tile=tile).collect():
        path = [p for p in walk(down, (r["x"], r["y"])) if p]
        at = next((i for i, p in enumerate(path) if (p[0] + p[1]) % 4 == int(r["grid_id"][1])), None)
        if at is None:
            assert r["hit"] is None and r["distance"] is None
        else:
            assert r["hit"] == path[at][1] * W + path[at][0]
            assert r["distance"] == pytest.approx(sum(step(a, b) for a, b in zip(path[:at], path[1:at + 1])))


def test_accumulation_stays_blank_below_the_data_edge(case):
    down, _, _, graph = case
    edge = {(x, y) for x, y in down if any((x + dx, y + dy) not in down for dx, dy in codes.NEIGHBOUR_OFFSETS)}
    count, blank = dict.fromkeys(down, 0), set()
    for p in down:
        path = walk(down, p)
        blank.update([p] if path[-1] is None else path if p in edge else [])
        for q in path[:-1] if path[-1] is None else path:
            count[q] += 1
    got = flow.edge_checked_accumulation(graph).collect()
    assert {(r["grid_id"], r["x"], r["y"]): r["acc"] for r in got} == {(g, *p): None if p in blank else n for g in ("g0", "g1") for p, n in count.items()}


def test_no_cells(case):
    graph = case[-1].limit(0)
    assert paths.first_marked(graph, "mark").collect() == [] == paths.upstream_totals(graph, {"n": "step"}).collect()


def test_rounds_count_open_paths_while_they_write(spark, monkeypatch):
    """Jobs that only count would read every table of a long calculation again and fill the driver's memory."""
    def count(_):
        raise AssertionError("a job of its own")

    chain = spark.range(20).select(F.lit("g").alias("grid_id"), F.col("id").alias("cell"), F.when(F.col("id") < 19, F.col("id") + 1).alias("down"),
                                   F.lit(1.0).alias("one"), (F.col("id") % 8 == 7).alias("mark"))
    monkeypatch.setattr(type(chain), "count", count)
    sums = {r["cell"]: r["n"] for r in jump.upstream_totals(chain, {"n": "one"}).collect()}
    hits = {r["cell"]: r["hit"] for r in jump.first_marked(chain, "mark").collect()}
    assert sums == {i: i + 1 for i in range(20)}
    assert hits == {i: i // 8 * 8 + 7 if i < 16 else None for i in range(20)}
