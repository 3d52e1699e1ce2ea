"""Two-way labelling of linked items by a minimum cut."""

from __future__ import annotations

from collections import deque


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling of least cost: True for items on the source side.

    ``costs[i]`` is what labelling item ``i`` False costs more than labelling it True, and
    each edge (i, j, weight) costs its weight if its two ends differ. Items whose own cost
    outweighs all their edges have only one possible label; fixing those first leaves a
    small graph, in which a maximum flow between the two sides finds the cut.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for i, j, weight in edges:
        if i != j and weight > 0:
            near[i][j] = near[i].get(j, 0.0) + weight
            near[j][i] = near[j].get(i, 0.0) + weight
    excess, label = list(costs), [None] * len(costs)
    bound = [sum(n.values()) for n in near]
    ready = [i for i, c in enumerate(excess) if abs(c) >= bound[i]]
    while ready:
        i = ready.pop()
        if label[i] is None:
            label[i] = excess[i] > 0
            for j, weight in near[i].items():
                if label[j] is None:
                    excess[j] += weight if label[i] else -weight
                    bound[j] -= weight
                    if abs(excess[j]) >= bound[j] - 1e-12:
                        ready.append(j)
    open_ = [i for i, x in enumerate(label) if x is None]
    if open_:
        held = {i: {j: w for j, w in near[i].items() if label[j] is None} for i in open_}
        for i, side in _flow({i: excess[i] for i in open_}, held).items():
            label[i] = side
    return label


def _flow(excess: dict[int, float], spare: dict[int, dict[int, float]]) -> dict[int, bool]:
    """Send all flow that fits from items with positive to items with negative excess.

    Rounds of shortest ways: distances to the nearest taker first, then pushes along them.
    What still has a way from a leftover excess lies on the source side.
    """
    tiny = 1e-9
    while True:
        distance = {i: 0 for i, e in excess.items() if e < -tiny}
        queue = deque(distance)
        while queue:
            j = queue.popleft()
            for i in spare[j]:
                if i not in distance and spare[i][j] > tiny:
                    distance[i] = distance[j] + 1
                    queue.append(i)
        givers = [i for i, e in excess.items() if e > tiny and i in distance]
        if not givers:
            break
        ways = {i: iter(list(spare[i])) for i in distance}
        for giver in givers:
            path = [giver]
            while path and excess[giver] > tiny:
                at = path[-1]
                if excess[at] < -tiny:
                    sent = min([excess[giver], -excess[at], *(spare[a][b] for a, b in zip(path, path[1:]))])
                    excess[giver] -= sent
                    excess[at] += sent
                    for a, b in zip(path, path[1:]):
                        spare[a][b] -= sent
                        spare[b][a] += sent
                    path, ways[giver] = [giver], iter(list(spare[giver]))
                    continue
                step = next((j for j in ways[at] if spare[at][j] > tiny and distance.get(j) == distance[at] - 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)
    side = {i for i, e in excess.items() if e > tiny}
    queue = deque(side)
    while queue:
        i = queue.popleft()
        for j, left in spare[i].items():
            if left > tiny and j not in side:
                side.add(j)
                queue.append(j)
    return {i: i in side for i in excess}
