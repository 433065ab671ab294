"""Brute-force reference implementations for queries that plain SQL cannot express."""

import math
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq

from tests.support.frames import collect_rows


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def read_samples(data_dir: str) -> list[tuple]:
    return [row[1:] for row in read_table_rows(data_dir, "trajectories")]


def group_tracks(samples) -> dict[int, list[tuple]]:
    """Group samples by robot into time-ordered lists of (tick, x, y)."""
    by_robot = defaultdict(list)
    for robot, tick, x, y in sorted(samples):
        by_robot[robot].append((tick, x, y))
    return by_robot


def find_contacts(samples, threshold: float = 1.0) -> dict[int, list[tuple]]:
    """Return, for each tick, the robot pairs closer than the threshold on both axes."""
    by_tick = defaultdict(list)
    for robot, tick, x, y in sorted(samples):
        by_tick[tick].append((robot, x, y))
    return {
        tick: [
            (a, b)
            for (a, ax, ay), (b, bx, by) in combinations(positions, 2)
            if abs(ax - bx) < threshold and abs(ay - by) < threshold
        ]
        for tick, positions in sorted(by_tick.items())
    }


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def deduplicate_first_wins(lines) -> list[tuple]:
    deduplicated = []
    for line_no, robot_id, name in sorted(lines):
        if all(
            robot_id != other_id and name != other_name
            for _, other_id, other_name in deduplicated
        ):
            deduplicated.append((line_no, robot_id, name))
    return deduplicated


def convoys(samples, min_robots: int = 3, min_secs: int = 10) -> list[tuple]:
    clusters = {
        tick: components(pairs) for tick, pairs in find_contacts(samples).items()
    }
    end_ticks = {}
    for start, initial_clusters in clusters.items():
        groups, tick = initial_clusters, start
        while groups:
            intersections = {
                group & cluster
                for group in groups
                for cluster in clusters.get(tick, ())
            }
            groups = {group for group in intersections if len(group) >= min_robots}
            end_ticks.update({(group, start): tick for group in groups})
            tick += 1
    candidates = [
        (g, start, end)
        for (g, start), end in end_ticks.items()
        if end - start + 1 >= min_secs
    ]
    return [
        (",".join(map(str, sorted(group))), start, end, len(group))
        for group, start, end in candidates
        if sum(s <= start and end <= e and group <= g for g, s, e in candidates) == 1
    ]


def message_spread(samples, source: int | None) -> list[tuple]:
    hops, arrivals = {source: 0}, []
    for tick, pairs in find_contacts(samples).items():
        senders_by_receiver = defaultdict(list)
        for a, b in pairs + [pair[::-1] for pair in pairs]:
            if a in hops and b not in hops:
                senders_by_receiver[b].append(a)
        for receiver, senders in senders_by_receiver.items():
            hops[receiver] = hops[min(senders)] + 1
            arrivals.append((receiver, tick, min(senders), hops[receiver]))
    return arrivals


def contact_rank(samples) -> list[tuple]:
    contact_secs = Counter(
        pair for pairs in find_contacts(samples).values() for pair in pairs
    )
    robots = sorted({robot for pair in contact_secs for robot in pair})
    if not robots:
        return []
    weights = np.array(
        [[contact_secs[min(a, b), max(a, b)] for b in robots] for a in robots]
    )
    coefficients = np.eye(len(robots)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(robots), 0.15))
    columns = ((weights > 0).sum(axis=0), weights.sum(axis=0), scores)
    return list(zip(robots, *[column.tolist() for column in columns]))


def dtw_distance(path_a, path_b) -> float:
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for i, p in enumerate(path_a):
        for j, q in enumerate(path_b):
            cost[i, j] = math.dist(p, q) + min(
                cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1]
            )
    return cost[len(path_a) - 1, len(path_b) - 1]


def minutes(track) -> dict[int, list[tuple]]:
    return {
        start: list(rows)
        for start, rows in groupby(track, key=lambda row: row[0] // 60 * 60)
    }


def minute_features(samples) -> list[tuple]:
    features = []
    for robot, track in group_tracks(samples).items():
        for start, rows in minutes(track).items():
            if len(rows) >= 30:
                steps = [
                    (math.dist(a[1:], b[1:]), b[0] - a[0]) for a, b in pairwise(rows)
                ]
                path_length = sum(distance for distance, _ in steps)
                straightness = (
                    math.dist(rows[0][1:], rows[-1][1:]) / path_length
                    if path_length
                    else 0.0
                )
                max_speed = max(distance / secs for distance, secs in steps)
                avg_speed = path_length / (rows[-1][0] - rows[0][0])
                features.append((robot, start, avg_speed, straightness, max_speed))
    return features


def hull_measures(points) -> tuple[float, float, float]:
    def build_half_hull(sorted_points):
        chain = []
        for x, y in sorted_points:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        return chain

    edges = list(
        pairwise(
            build_half_hull(sorted(points))
            + build_half_hull(sorted(points, reverse=True))
        )
    )
    area = abs(sum(ax * by - bx * ay for (ax, ay), (bx, by) in edges)) / 2
    return (
        area,
        sum(math.dist(*edge) for edge in edges),
        float(np.ptp(points, axis=0).prod()),
    )


def kalman_states(track, process_noise: float = 0.01) -> list[tuple]:
    states, last_tick = [], -math.inf
    for tick, x, y in track:
        dt, last_tick = tick - last_tick, tick
        if dt > 10:
            state = np.array([[x, y], [0.0, 0.0]])
            covariance = np.diag([0.01, 1.0])
        else:
            transition = np.array([[1.0, dt], [0.0, 1.0]])
            noise = process_noise * np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]])
            state = transition @ state
            covariance = transition @ covariance @ transition.T + noise
            gain = covariance[:, :1] / (covariance[0, 0] + 0.01)
            state = state + gain * (np.array([x, y]) - state[0])
            covariance = covariance - gain * covariance[0]
        states.append((tick, *state.ravel().tolist()))
    return states


def runs(track) -> list[list[tuple]]:
    grouped = groupby(enumerate(track), key=lambda item: item[1][0] - item[0])
    return [[row for _, row in run] for _, run in grouped]


def reconstruction_errors(run, vertices) -> np.ndarray:
    (ticks, xs, ys), (vertex_ticks, vertex_xs, vertex_ys) = (
        np.array(run).T,
        np.array(vertices).T,
    )
    return np.hypot(
        xs - np.interp(ticks, vertex_ticks, vertex_xs),
        ys - np.interp(ticks, vertex_ticks, vertex_ys),
    )


def douglas_peucker_count(run, tolerance: float = 0.5) -> int:
    vertices = {run[0], run[-1]}
    while (errors := reconstruction_errors(run, sorted(vertices))).max() > tolerance:
        vertices.add(run[errors.argmax()])
    return len(vertices)


def check_reconstruction(samples, simplified) -> int:
    """Assert the reconstruction error is within tolerance; return the Douglas-Peucker point count."""
    simplified_set = set(simplified)
    reference_count = 0
    assert len(simplified_set) == len(simplified) and simplified_set <= set(samples)
    for robot, track in group_tracks(samples).items():
        for run in runs(track):
            vertices = [row for row in run if (robot, *row) in simplified_set]
            assert (vertices[0], vertices[-1]) == (run[0], run[-1])
            assert reconstruction_errors(run, vertices).max() <= 0.5 + 1e-9
            reference_count += douglas_peucker_count(run)
    return reference_count


def find_similar_routes(samples) -> list[tuple]:
    routes = {
        robot: {(math.floor(x / 2), math.floor(y / 2)) for _, x, y in track}
        for robot, track in group_tracks(samples).items()
    }
    eligible_routes = [
        (robot, cells) for robot, cells in routes.items() if len(cells) >= 10
    ]
    return [
        (a, b, len(cells_a & cells_b), len(cells_a & cells_b) / len(cells_a | cells_b))
        for (a, cells_a), (b, cells_b) in combinations(eligible_routes, 2)
        if 2 * len(cells_a & cells_b) >= len(cells_a | cells_b)
    ]
