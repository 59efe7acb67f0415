"""Bin packing by a grouping genetic algorithm on counts of item sizes.

A solution lists bins by content, each with the number of bins that hold it, so
its size depends on the different item sizes and not on the number of items.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter

#: A bin's content (sizes, largest first) and how many bins hold just that.
Bins = dict[tuple[int, ...], int]


def best_fit(counts: dict[int, int], capacity: int, bins: Bins | None = None, order: list[int] | None = None) -> Bins:
    """Put items into the fullest bins that have room for them, opening new ones where none has.

    ``counts`` are the numbers of items by size, placed in descending ``order``
    of size by default. All items of a size that meet equal bins go at once.
    """
    by_slack: dict[int, Bins] = {}
    slacks: list[int] = []

    def put(content: tuple[int, ...], times: int, slack: int) -> None:
        if slack not in by_slack:
            by_slack[slack] = {}
            insort(slacks, slack)
        by_slack[slack][content] = by_slack[slack].get(content, 0) + times

    for content, times in (bins or {}).items():
        put(content, times, capacity - sum(content))
    for size in order or sorted(counts, reverse=True):
        left = counts.get(size, 0)
        while left:
            at = bisect_left(slacks, size)
            if at < len(slacks):
                slack = slacks[at]
                content, times = by_slack[slack].popitem()
                if not by_slack[slack]:
                    del by_slack[slack], slacks[at]
            else:
                slack, content, times = capacity, (), left
            each = min(slack // size, left)
            used = min(times, left // each)
            if times > used and content:
                put(content, times - used, slack)
            put(tuple(sorted((*content, *[size] * each), reverse=True)), used, slack - size * each)
            left -= used * each
    return {content: times for group in by_slack.values() for content, times in group.items()}


def crossover(receiver: Bins, donor: Bins, capacity: int, rng: random.Random) -> Bins:
    """Inject whole well-filled bins of ``donor``, drop the receiver's bins that now hold
    items twice, and best-fit the items which that displaced."""
    counts = Counter()
    for content, times in receiver.items():
        for size in content:
            counts[size] += times
    child: Bins = {}

    def take(content: tuple[int, ...], times: int) -> None:
        needs = Counter(content)
        times = min(times, *(counts[size] // n for size, n in needs.items()))
        if times > 0:
            child[content] = child.get(content, 0) + times
            for size, n in needs.items():
                counts[size] -= n * times

    fill = lambda item: capacity - sum(item[0])
    best = sorted(donor.items(), key=fill)
    for content, times in best[: max(1, len(best) * 2 // 3)]:
        if rng.random() < 0.5:
            take(content, rng.randint(1, times))
    for content, times in sorted(receiver.items(), key=lambda item: (fill(item), rng.random())):
        if capacity - sum(content) <= capacity // 50 or rng.random() < 0.5:
            take(content, times)
    return best_fit({size: n for size, n in counts.items() if n}, capacity, child)


def cost(bins: Bins, capacity: int) -> tuple[int, int]:
    """Number of bins; of equally many, those with the fuller bins (less even fill) are better."""
    return sum(bins.values()), -sum(times * sum(content) ** 2 for content, times in bins.items())


def evolve(population: list[Bins], counts: dict[int, int], capacity: int, generations: int, size: int, rng: random.Random) -> list[Bins]:
    """One island's next ``generations``; returns its population, best first."""
    bound = -(-sum(s * n for s, n in counts.items()) // capacity)
    population = list(population)
    while len(population) < size:  # newcomers place the sizes in a partly shuffled order
        order = sorted(counts, key=lambda s: -s * rng.uniform(0.8 if population else 1.0, 1.0))
        population.append(best_fit(counts, capacity, order=order))
    population.sort(key=lambda b: cost(b, capacity))
    for _ in range(generations):
        if cost(population[0], capacity)[0] <= bound:
            break
        a, b = sorted(rng.sample(range(size), 2))
        child = crossover(population[b], population[a], capacity, rng)
        population[-1] = child
        population.sort(key=lambda b: cost(b, capacity))
    return population
