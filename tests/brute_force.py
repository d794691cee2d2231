"""Brute-force reference implementations, on sets of (i, j) and dicts from (i, j) to values."""

import heapq
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from math import dist, inf, isclose

import numpy as np

OFFSETS_4 = [(-1, 0), (0, 1), (1, 0), (0, -1)]
OFFSETS_8 = [(-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1)]


def get_neighbors(cell, offsets=OFFSETS_8):
    return [(cell[0] + di, cell[1] + dj) for di, dj in offsets]


def run_passes(height, width, cells, rule, passes=1):
    for _ in range(passes):
        counts = Counter(neighbor for cell in cells for neighbor in get_neighbors(cell))
        cells = {
            (i, j)
            for i, j in {*cells, *counts}
            if 1 <= i <= height and 1 <= j <= width
            if counts[i, j] in (rule.keep if (i, j) in cells else rule.fill)
        }
    return set(cells)


def run_until_stable(height, width, cells, rule):
    cells, passes = set(cells), 0
    while (next_cells := run_passes(height, width, cells, rule)) != cells:
        cells, passes = next_cells, passes + 1
    return cells, passes


def thin(cells):
    def is_removable(cell, cells, is_first_subpass):
        ring = [neighbor in cells for neighbor in get_neighbors(cell)]
        north, east, south, west = ring[::2]
        if is_first_subpass:
            is_protected = east and south and (north or west)
        else:
            is_protected = north and west and (east or south)
        transitions = sum(ring[k] and not ring[k - 1] for k in range(8))
        return 2 <= sum(ring) <= 6 and transitions == 1 and not is_protected

    previous, cells = None, set(cells)
    while cells != previous:
        previous = cells
        for is_first_subpass in (True, False):
            cells = {
                cell
                for cell in cells
                if not is_removable(cell, cells, is_first_subpass)
            }
    return cells


def find_regions(cells, offsets=OFFSETS_8):
    """Return the connected regions as {smallest cell: all cells}."""
    regions, unvisited = {}, set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            neighbors = unvisited.intersection(get_neighbors(cell, offsets))
            unvisited -= neighbors
            region.extend(neighbors)
        regions[min(region)] = set(region)
    return regions


def holes(height, width, cells):
    empty = {(i, j) for i in range(1, height + 1) for j in range(1, width + 1)} - set(
        cells
    )
    return {
        label: region
        for label, region in find_regions(empty, OFFSETS_4).items()
        if all(1 < i < height and 1 < j < width for i, j in region)
    }


def sieve(height, width, cells, min_size):
    retained = set().union(
        *(region for region in find_regions(cells).values() if len(region) >= min_size)
    )
    hole_regions = holes(height, width, retained).values()
    return retained.union(*(hole for hole in hole_regions if len(hole) < min_size))


def labels(regions):
    return [
        (*cell, *label, len(region))
        for label, region in regions.items()
        for cell in region
    ]


def compute_region_profiles(values):
    for label, region in find_regions(values).items():
        rows, columns = zip(*region)
        perimeter = sum(
            other not in region
            for cell in region
            for other in get_neighbors(cell, OFFSETS_4)
        )
        total = sum(values[cell] for cell in region)
        size = len(region)
        bbox = max(rows), min(columns), max(columns)
        yield *label, size, total, perimeter, *bbox, sum(rows) / size, sum(
            columns
        ) / size


def grow_from_strong(values, low_threshold, high_threshold):
    for region in find_regions(
        cell for cell, v in values.items() if v >= low_threshold
    ).values():
        if any(values[cell] >= high_threshold for cell in region):
            yield from (
                (*cell, values[cell], values[cell] >= high_threshold) for cell in region
            )


def track_regions(old_cells, new_cells):
    old_labels, new_labels = (
        {
            cell: label
            for label, region in find_regions(cells).items()
            for cell in region
        }
        for cells in (old_cells, new_cells)
    )
    overlaps = Counter(
        (old_labels[cell], new_labels[cell])
        for cell in old_labels
        if cell in new_labels
    )
    old_matches = Counter(a for a, _ in overlaps)
    new_matches = Counter(b for _, b in overlaps)
    change_types = [["continued", "merged"], ["split", "mixed"]]
    for (a, b), count in overlaps.items():
        yield *a, *b, count, change_types[old_matches[a] > 1][new_matches[b] > 1]
    for label in set(old_labels.values()) - set(old_matches):
        yield *label, None, None, 0, "vanished"
    for label in set(new_labels.values()) - set(new_matches):
        yield None, None, *label, 0, "appeared"


def outlines(cells):
    edge_to_cell = {}
    for i, j in cells:
        vertices = [(i - 1, j - 1), (i - 1, j), (i, j), (i, j - 1)]
        for k, neighbor in enumerate(get_neighbors((i, j), OFFSETS_4)):
            if neighbor not in cells:
                edge_to_cell[vertices[k], vertices[(k + 1) % 4]] = (i, j)
    visited = set()
    for edge in sorted(edge_to_cell):
        path = []
        while edge not in visited:
            visited.add(edge)
            path.append(edge[0])
            outgoing = [
                (edge[1], end)
                for end in get_neighbors(edge[1], OFFSETS_4)
                if (edge[1], end) in edge_to_cell
            ]
            other_cell_edges = [
                other for other in outgoing if edge_to_cell[other] != edge_to_cell[edge]
            ]
            edge = (other_cell_edges or outgoing)[0]
        if path:
            triples = list(zip(path[-1:] + path, path, path[1:] + path[:1]))
            corners = [b for a, b, c in triples if a[0] != c[0] and a[1] != c[1]]
            signed_area = sum(b[1] * c[0] - c[1] * b[0] for _, b, c in triples)
            yield *path[0], signed_area < 0, len(path), corners


def find_nearest_cells(old_cells, new_cells):
    for i, j in set(new_cells) - set(old_cells):
        candidates = (((i - a) ** 2 + (j - b) ** 2, a, b) for a, b in old_cells)
        squared_distance, *cell = min(candidates, default=(None, None, None))
        yield i, j, *cell, squared_distance


def buffer(height, width, cells, radius):
    for i in range(1, height + 1):
        for j in range(1, width + 1):
            nearest = min((max(abs(i - a), abs(j - b)), a, b) for a, b in cells)
            if nearest[0] <= radius:
                yield i, j, *nearest


def compute_basins(values):
    paths = {}
    for cell in values:
        path = paths[cell] = [cell]
        while lower := [
            n for n in get_neighbors(path[-1]) if values.get(n, inf) < values[path[-1]]
        ]:
            path.append(min(lower, key=lambda n: (values[n], n)))
    upstream_counts = Counter(cell for path in paths.values() for cell in path)
    return [
        (*cell, *path[-1], len(path) - 1, upstream_counts[cell])
        for cell, path in paths.items()
    ]


def fill_gaps(height, width, values, passes):
    for pass_no in range(1, passes + 1):
        filled = {}
        for i, j in {n for cell in values for n in get_neighbors(cell)} - set(values):
            if 1 <= i <= height and 1 <= j <= width:
                neighbor_values = [
                    values[n] for n in get_neighbors((i, j)) if n in values
                ]
                filled[i, j] = sum(neighbor_values) // len(neighbor_values)
                yield i, j, filled[i, j], pass_no
        values = values | filled


def dijkstra(sources, get_successors):
    """Run Dijkstra from {node: cost}; `get_successors(node, cost)` returns (cost, node) pairs."""
    costs = {}
    heap = sorted((cost, node) for node, cost in sources.items())
    while heap:
        cost, node = heapq.heappop(heap)
        if node not in costs:
            costs[node] = cost
            for successor in get_successors(node, cost):
                heapq.heappush(heap, successor)
    return costs


def filled_levels(height, width, values):
    extent = {(i, j) for i in range(1, height + 1) for j in range(1, width + 1)}

    def get_successors(cell, spill_level):
        return [
            (max(spill_level, values.get(n, -inf)), n)
            for n in get_neighbors(cell)
            if n in extent
        ]

    boundary = {
        cell: values.get(cell, -inf)
        for cell in extent
        if set(get_neighbors(cell)) - extent
    }
    levels = dijkstra(boundary, get_successors)
    return [(*cell, v, levels[cell], levels[cell] - v) for cell, v in values.items()]


def move_cost(values, a, b):
    return (max(values[a], 1) + max(values[b], 1)) / 2 * dist(a, b)


def assert_least_cost_paths(values, sources, actual):
    """Check `actual`, which maps each pixel to (cost, next_i, next_j), against Dijkstra."""

    def get_successors(cell, cost):
        return [
            (cost + move_cost(values, cell, n), n)
            for n in get_neighbors(cell)
            if n in values
        ]

    costs = dijkstra({cell: 0 for cell in sources if cell in values}, get_successors)
    assert actual.keys() == values.keys()
    for cell, (cost, *next_cell) in actual.items():
        if not costs.get(cell):
            assert (cost, *next_cell) == (costs.get(cell), None, None)
        else:
            assert tuple(next_cell) in get_neighbors(cell) and isclose(
                cost, costs[cell]
            )
            assert isclose(
                cost, costs[*next_cell] + move_cost(values, cell, tuple(next_cell))
            )


def canonicalize_shape(region):
    """Return the smallest of a region's eight rotations and reflections, moved to the origin."""
    orientations = []
    for _ in range(4):
        region = [(j, -i) for i, j in region]
        for orientation in (region, [(i, -j) for i, j in region]):
            top, left = map(min, zip(*orientation))
            orientations.append(
                tuple(sorted((i - top, j - left) for i, j in orientation))
            )
    return min(orientations)


def episodes(readings):
    """Cluster readings (id, grid_id, i, j, v, time) in the same or adjacent cells within five minutes."""
    unvisited = defaultdict(set)
    for reading in readings:
        unvisited[reading[1:4]].add(reading)
    for start in sorted(readings):
        if start in unvisited[start[1:4]]:
            unvisited[start[1:4]].remove(start)
            episode = [start]
            for _, grid_id, i, j, _, time in episode:
                for cell in [(i, j), *get_neighbors((i, j))]:
                    candidates = unvisited[grid_id, *cell]
                    linked = {
                        r
                        for r in candidates
                        if abs(r[-1] - time) <= timedelta(minutes=5)
                    }
                    candidates -= linked
                    episode += linked
            yield episode


def summits(values):
    """Yield each summit with its size, saddle and prominence, using a highest-first priority flood."""
    seen = set()
    for start in sorted(values):
        if start in seen:
            continue
        peak, plateau, stack = values[start], {start}, [start]
        while stack:
            equal_neighbors = {
                n for n in get_neighbors(stack.pop()) if values.get(n) == peak
            } - plateau
            plateau |= equal_neighbors
            stack += equal_neighbors
        seen |= plateau
        if any(
            values.get(n, peak) > peak for cell in plateau for n in get_neighbors(cell)
        ):
            continue
        lowest = peak
        visited = {start}
        frontier = [(-peak, start)]
        while frontier and -frontier[0][0] <= peak:
            _, cell = heapq.heappop(frontier)
            lowest = min(lowest, values[cell])
            for neighbor in get_neighbors(cell):
                if neighbor in values and neighbor not in visited:
                    visited.add(neighbor)
                    heapq.heappush(frontier, (-values[neighbor], neighbor))
        yield *start, peak, len(plateau), lowest if frontier else None, peak - lowest


def compute_visibility(values, observer, eye_height):
    """Yield each pixel with its visibility and the extra height it needs to be visible."""
    eye_level = values[observer] + eye_height
    for (i, j), target in values.items():
        offsets, rise = (i - observer[0], j - observer[1]), 0
        for k in range(1, n := max(map(abs, offsets))):
            ray_cell = tuple(
                origin + (2 * k * d + n) // (2 * n)
                for origin, d in zip(observer, offsets)
            )
            if ray_cell in values:
                rise = max(
                    rise,
                    -(
                        ((target - eye_level) * k - (values[ray_cell] - eye_level) * n)
                        // k
                    ),
                )
        yield i, j, rise == 0, rise


def contours(values, level):
    """Return the contour lines at `level` as {smallest edge: points, in either direction}."""
    points, adjacency = {}, defaultdict(list)
    for i, j in values:
        corners = [(i, j), (i, j + 1), (i + 1, j + 1), (i + 1, j)]
        if all(corner in values for corner in corners):
            crossed_edges = {}
            for a, b in map(sorted, pairwise([*corners, corners[0]])):
                if (values[a] > level) != (values[b] > level):
                    edge = (*a, "down" if a[1] == b[1] else "right")
                    fraction = (level - values[a]) / (values[b] - values[a])
                    points[edge] = tuple(p + fraction * (q - p) for p, q in zip(a, b))
                    crossed_edges[edge] = min(a, b, key=values.get)
            by_low_corner = sorted(crossed_edges, key=crossed_edges.get)
            for a, b in zip(by_low_corner[::2], by_low_corner[1::2]):
                adjacency[a].append(b)
                adjacency[b].append(a)
    lines = {}
    for start in sorted(adjacency, key=lambda edge: (len(adjacency[edge]), edge)):
        line = [start]
        while adjacency[line[-1]]:
            line.append(adjacency[line[-1]].pop())
            adjacency[line[-1]].remove(line[-2])
        if len(line) > 1:
            lines[min(line)] = [points[edge] for edge in line]
    return lines


def solve_dense_surface(values):
    """Interpolate {position: value} over the cells' bounding box by solving a dense linear system."""
    rows, columns = (range(min(axis), max(axis) + 1) for axis in zip(*values))
    unknowns = [(i, j) for i in rows for j in columns if (i, j) not in values]
    cell_index = {cell: n for n, cell in enumerate(unknowns)}
    baseline = min(values.values())
    matrix = np.zeros((len(unknowns), len(unknowns)))
    rhs = np.zeros(len(unknowns))
    for cell, n in cell_index.items():
        for neighbor in get_neighbors(cell):
            matrix[n, n] += neighbor in cell_index or neighbor in values
            rhs[n] += values.get(neighbor, baseline) - baseline
            if neighbor in cell_index:
                matrix[n, cell_index[neighbor]] = -1
    return values | dict(zip(unknowns, np.linalg.solve(matrix, rhs) + baseline))
