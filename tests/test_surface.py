"""Flow accumulation, D8 directions and depression filling against
brute-force Python on small grids, including cycles, gaps, flats and pits."""

from __future__ import annotations

import heapq
import math
import random

import pytest

from raw_tables import cell_rows, grid_row
from rillflow.plans import terrain

POW2 = {1: (1, 0), 128: (1, -1), 64: (0, -1), 32: (-1, -1), 16: (-1, 0), 8: (-1, 1), 4: (0, 1), 2: (1, 1)}
CODE = {(1, 0): 1, (1, -1): 2, (0, -1): 3, (-1, -1): 4, (-1, 0): 5, (-1, 1): 6, (0, 1): 7, (1, 1): 8}
NEIGHBOURS = [(-1, -1), (0, -1), (1, -1), (-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]


def random_dirs(seed, w, h):
    rnd = random.Random(seed)
    codes = list(POW2) * 3 + [0, 255, 247]
    return [[None if rnd.random() < 0.08 else rnd.choice(codes) for _ in range(w)] for _ in range(h)]


def brute_accumulation(dirs):
    h, w = len(dirs), len(dirs[0])
    counted = {(x, y) for y in range(h) for x in range(w) if dirs[y][x] is not None and dirs[y][x] != 247}

    def down(c):
        off = POW2.get(dirs[c[1]][c[0]])
        if off is None:
            return None
        n = (c[0] + off[0], c[1] + off[1])
        return n if n in counted else None

    paths = {}
    for c in counted:
        seen, cur, path = set(), c, []
        while cur is not None and cur not in seen:
            seen.add(cur)
            path.append(cur)
            cur = down(cur)
        paths[c] = None if cur is not None else path
    acc = {}
    for c in counted:
        if paths[c] is None:
            acc[c] = None
        else:
            acc[c] = sum(1 for u in counted if paths[u] is not None and c in paths[u])
    return acc


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_accumulation_matches_brute_force(spark, folder, seed):
    dirs = random_dirs(seed, 9, 7)
    dem = [[1.0 if d is not None else None for d in row] for row in dirs]
    f = folder(grids=[grid_row("g", 9, 7)], terrain_cells=cell_rows("g", dem=dem, dirs=dirs))
    got = {(r["x"], r["y"]): r["acc"] for r in terrain.flow_accumulation(spark, f).collect()}
    assert got == brute_accumulation(dirs)


def brute_d8(dem):
    h, w = len(dem), len(dem[0])
    valid = {(x, y) for y in range(h) for x in range(w) if dem[y][x] is not None}
    best = {}
    for (x, y) in valid:
        cands = []
        for dx, dy in NEIGHBOURS:
            n = (x + dx, y + dy)
            if n in valid:
                v = (dem[y][x] - dem[n[1]][n[0]]) / (1.0 if dx == 0 or dy == 0 else math.sqrt(2))
                if v > 0:
                    cands.append((-v, CODE[(dx, dy)]))
        if cands:
            v, code = min(cands)
            best[(x, y)] = (code, -v)
    # Flats: breadth-first from cells with a lower neighbour through equal heights.
    dist = {c: 0 for c in best}
    frontier = list(best)
    while frontier:
        nxt = []
        for (x, y) in frontier:
            for dx, dy in NEIGHBOURS:
                n = (x - dx, y - dy)
                if n in valid and n not in dist and dem[n[1]][n[0]] == dem[y][x]:
                    dist[n] = dist[(x, y)] + 1
                    nxt.append(n)
        frontier = nxt
    out = {}
    for c in valid:
        if c in best:
            out[c] = best[c]
        elif c in dist:
            x, y = c
            codes = [CODE[(dx, dy)] for dx, dy in NEIGHBOURS
                     if (x + dx, y + dy) in dist and dist[(x + dx, y + dy)] == dist[c] - 1
                     and dem[y + dy][x + dx] == dem[y][x]]
            out[c] = (min(codes), 0.0)
        else:
            out[c] = (None, 0.0)
    return out


def random_dem(seed, w, h, top=4, gaps=0.05):
    rnd = random.Random(seed)
    return [[None if rnd.random() < gaps else float(rnd.randint(0, top)) for _ in range(w)] for _ in range(h)]


def brute_fill(dem):
    h, w = len(dem), len(dem[0])
    valid = {(x, y) for y in range(h) for x in range(w) if dem[y][x] is not None}
    best, heap = {}, []
    for (x, y) in valid:
        if sum((x + dx, y + dy) in valid for dx, dy in NEIGHBOURS) < 8:
            best[(x, y)] = dem[y][x]
            heap.append((dem[y][x], x, y))
    heapq.heapify(heap)
    while heap:
        lvl, x, y = heapq.heappop(heap)
        if lvl > best[(x, y)]:
            continue
        for dx, dy in NEIGHBOURS:
            n = (x + dx, y + dy)
            if n in valid:
                cand = max(lvl, dem[n[1]][n[0]])
                if cand < best.get(n, math.inf):
                    best[n] = cand
                    heapq.heappush(heap, (cand, n[0], n[1]))
    return best
