"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import date

import numpy as np


def all_shortest_paths(
    edges: Sequence[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return the Floyd-Warshall shortest distance for each reachable pair of distinct nodes, in node order."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    distances = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, weight in edges:
        distances[nodes.index(source), nodes.index(target)] = weight
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[[k], :])
    return [
        (nodes[i], nodes[j], int(distances[i, j]))
        for i, j in np.argwhere(np.isfinite(distances))
        if i != j
    ]


def contains(vertices: Sequence[tuple[float, float]], x: float, y: float) -> bool:
    """Return whether a point is inside a polygon, casting a ray north and applying the even-odd rule."""
    edges = zip(vertices, [*vertices[1:], vertices[0]], strict=True)
    crossings = [
        (ax > x) != (bx > x) and ay + (by - ay) * (x - ax) / (bx - ax) > y
        for (ax, ay), (bx, by) in edges
    ]
    return sum(crossings) % 2 == 1


def parse_rates(body: str | None) -> Iterator[tuple[date, float | None]]:
    """Yield (date, rate) for each row with a valid date, using the standard library CSV parser."""
    lines = (body or "").removeprefix("\N{BYTE ORDER MARK}").split("\n")
    header, *rows = (next(csv.reader([line])) for line in lines)
    if {"TIME_PERIOD", "OBS_VALUE"} <= set(header):
        for row in rows:
            fields = dict(zip(header, row, strict=False))
            date_str = fields.get("TIME_PERIOD", "").strip(" ")
            with suppress(ValueError):
                if date.fromisoformat(date_str).isoformat() == date_str:
                    yield date.fromisoformat(date_str), _parse_number(
                        fields.get("OBS_VALUE")
                    )


def parse_records(
    body: str | None,
) -> Iterator[tuple[str | None, int | None, float | None]]:
    """Yield (country code, year, value) for each record in a response, using the standard library JSON parser."""
    try:
        payload = json.loads(body or "", parse_int=str, parse_float=str)
    except ValueError:
        return
    match payload:
        case [_, list(records), *_]:
            for record in (record for record in records if isinstance(record, dict)):
                year = str(record.get("date"))
                is_year = len(year) == 4 and year.isascii() and year.isdigit()
                yield record.get("countryiso3code"), (
                    int(year) if is_year else None
                ), _parse_number(record.get("value"))


def _parse_number(text: object) -> float | None:
    with suppress(ValueError):
        if (
            isinstance(text, str)
            and set(text) <= set("0123456789+-.eE ")
            and math.isfinite(float(text))
        ):
            return float(text)
    return None
