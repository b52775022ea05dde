"""Brute-force Python reference implementations, for results that cannot be expressed in SQL."""

import math
import statistics
import struct
from collections import defaultdict

import pytest


def decode_avro_body(body):
    """Decode the seven fields of an Avro body, leaving strings as bytes. Return None if it is malformed."""
    fields, offset = [], 0
    for index in range(7):
        if index == 2:
            size = 8
        else:
            end = next(
                (
                    pos
                    for pos in range(offset, min(offset + 10, len(body)))
                    if body[pos] < 128
                ),
                None,
            )
            if end is None:
                return None
            zigzag = sum(
                (byte & 127) << (7 * i) for i, byte in enumerate(body[offset : end + 1])
            )
            if zigzag % 2:
                return None
            size, offset = zigzag // 2, end + 1
        if offset + size > len(body):
            return None
        fields.append(
            struct.unpack("<d", body[offset : offset + size])[0]
            if index == 2
            else body[offset : offset + size]
        )
        offset += size
    return fields


def window_starts(row, slide):
    """Return the start times, in epoch seconds, of the one-minute windows that contain the row."""
    event_time = row["transaction_timestamp"]
    if event_time is None:
        return []
    latest_start = int(event_time.replace(microsecond=0).timestamp()) // slide * slide
    return list(range(latest_start, latest_start - 60, -slide))


def windows(rows, slide=60):
    """Group rows by (sender, window start)."""
    rows_by_window = defaultdict(list)
    for row in rows:
        for start in window_starts(row, slide):
            rows_by_window[row["sender_account"], start].append(row)
    return rows_by_window


def features(rows):
    amounts = (
        float(row["transaction_amount"])
        for row in rows
        if row["transaction_amount"] is not None
    )
    failures = sum(row["transaction_status"] == "failed" for row in rows)
    return len(rows), math.fsum(filter(math.isfinite, amounts)), failures


def members(rows, slide=60):
    """Return a (row, window features) pair for each row in each window, skipping rows with a null id."""
    pairs = []
    for window_rows in windows(rows, slide).values():
        point = features(window_rows)
        pairs += [
            (row, point) for row in window_rows if row["transaction_id"] is not None
        ]
    return pairs


def points(rows, slide=60):
    return [point for _, point in members(rows, slide)]


def standard_deviations(raw_points):
    return tuple(statistics.stdev(values) for values in zip(*raw_points, strict=True))


def scaled(raw_points, scales):
    return [
        tuple(
            x / scale if scale else 0.0 for x, scale in zip(point, scales, strict=True)
        )
        for point in raw_points
    ]


def nearest_cluster(point, centres):
    return min(
        range(len(centres)), key=lambda cluster: math.dist(point, centres[cluster])
    )


def clusters(scaled_points, centres):
    """Group points by their nearest cluster centre."""
    groups = [[] for _ in centres]
    for point in scaled_points:
        groups[nearest_cluster(point, centres)].append(point)
    return groups


def mean(some_points):
    return tuple(statistics.fmean(values) for values in zip(*some_points, strict=True))


def cost(some_points, centre):
    return math.fsum(math.dist(point, centre) ** 2 for point in some_points)


def silhouette(groups):
    """Compute the mean silhouette score from all pairwise squared distances."""
    scores = []
    for cluster in groups:
        for point in cluster:
            intra_dist = cost(cluster, point) / max(len(cluster) - 1, 1)
            inter_dist = min(
                cost(other, point) / len(other)
                for other in groups
                if other is not cluster
            )
            scores.append(
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if len(cluster) > 1
                else 0.0
            )
    return statistics.fmean(scores)


def assert_converged(scaled_points, centres):
    """Assert that the centres are a converged k-means fit, sorted by norm, and return their clusters."""
    groups = clusters(scaled_points, centres)
    norms = [math.hypot(*centre) for centre in centres]
    assert all(groups)
    assert norms == sorted(norms)
    best_cost = sum(cost(cluster, mean(cluster)) for cluster in groups)
    assert best_cost == pytest.approx(sum(map(cost, groups, centres)), rel=0.01)
    return groups
