"""Geometry rules of ``hazardlens.functions.geo`` written as DuckDB SQL
expressions over plain numbers, for independent statements of what the
spatial jobs return (every pair tested, no grid)."""

A = 6378137.0
F = 1 / 298.257223563


def lambert(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """WGS84 distance in metres between two points (Lambert's formula)."""
    b1 = f"atan({1 - F!r} * tan(radians({lat1})))"
    b2 = f"atan({1 - F!r} * tan(radians({lat2})))"
    h = (f"(pow(sin(({b2} - {b1}) / 2), 2) + cos({b1}) * cos({b2}) "
         f"* pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    sig = f"(2 * asin(sqrt(least(greatest({h}, 0.0), 1.0))))"
    p = f"(({b1} + {b2}) / 2)"
    q = f"(({b2} - {b1}) / 2)"
    x = f"(({sig} - sin({sig})) * pow(sin({p}), 2) * pow(cos({q}), 2) / pow(cos({sig} / 2), 2))"
    y = f"(({sig} + sin({sig})) * pow(cos({p}), 2) * pow(sin({q}), 2) / pow(sin({sig} / 2), 2))"
    return f"(CASE WHEN {sig} = 0 THEN 0.0 ELSE {A!r} * ({sig} - {F / 2!r} * ({x} + {y})) END)"


def haversine_km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) "
         f"* cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(least({h}, 1.0))))"


def ring_crossings(r: str, px: str, py: str) -> str:
    """Edges of ring ``r`` (a list of points) crossed by the ray toward +lon."""
    a, b = f"{r}[i]", f"{r}[(i % len({r})) + 1]"
    return (f"list_sum(list_transform(range(1, len({r}) + 1), lambda i: CASE WHEN "
            f"(({a}.lat > {py}) != ({b}.lat > {py})) AND {px} < ({b}.lon - {a}.lon) * "
            f"({py} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lon THEN 1 ELSE 0 END))")


def on_ring(r: str, px: str, py: str) -> str:
    a, b = f"{r}[i]", f"{r}[(i % len({r})) + 1]"
    cross = f"(({b}.lon - {a}.lon) * ({py} - {a}.lat) - ({b}.lat - {a}.lat) * ({px} - {a}.lon))"
    return (f"list_bool_or(list_transform(range(1, len({r}) + 1), lambda i: {cross} = 0 AND "
            f"{px} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon) AND "
            f"{py} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat)))")


def contains(rings: str, px: str, py: str) -> str:
    """Strict even-odd containment over all rings (edges are outside)."""
    total = f"list_sum(list_transform({rings}, lambda r: {ring_crossings('r', px, py)}))"
    edge = f"list_bool_or(list_transform({rings}, lambda r: {on_ring('r', px, py)}))"
    return f"(({total}) % 2 = 1 AND NOT coalesce({edge}, false))"


def orient(ax, ay, bx, by, cx, cy) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def within(ax, ay, bx, by, cx, cy) -> str:
    return (f"({cx} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) AND "
            f"{cy} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def segments_meet(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y) -> str:
    o1 = orient(p1x, p1y, p2x, p2y, q1x, q1y)
    o2 = orient(p1x, p1y, p2x, p2y, q2x, q2y)
    o3 = orient(q1x, q1y, q2x, q2y, p1x, p1y)
    o4 = orient(q1x, q1y, q2x, q2y, p2x, p2y)
    return (f"((sign({o1}) * sign({o2}) < 0 AND sign({o3}) * sign({o4}) < 0) "
            f"OR ({o1} = 0 AND {within(p1x, p1y, p2x, p2y, q1x, q1y)}) "
            f"OR ({o2} = 0 AND {within(p1x, p1y, p2x, p2y, q2x, q2y)}) "
            f"OR ({o3} = 0 AND {within(q1x, q1y, q2x, q2y, p1x, p1y)}) "
            f"OR ({o4} = 0 AND {within(q1x, q1y, q2x, q2y, p2x, p2y)}))")
