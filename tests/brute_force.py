"""Level-wise brute-force item set mining, independent of Spark, for the tests."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations


def frequent_itemsets(baskets: list[frozenset], min_support: float) -> dict[frozenset, int]:
    threshold = max(1, math.ceil(Fraction(str(min_support)) * len(baskets)))
    result: dict[frozenset, int] = {}
    level = {}
    for b in baskets:
        for item in b:
            level[frozenset([item])] = level.get(frozenset([item]), 0) + 1
    level = {s: c for s, c in level.items() if c >= threshold}
    size = 1
    while level:
        result.update(level)
        size += 1
        items = sorted({i for s in level for i in s})
        prev = set(level)
        candidates = []
        for combo in combinations(items, size):
            s = frozenset(combo)
            if all(frozenset(sub) in prev for sub in combinations(combo, size - 1)):
                candidates.append(s)
        counts = {c: 0 for c in candidates}
        for b in baskets:
            if len(b) < size:
                continue
            for c in candidates:
                if c <= b:
                    counts[c] += 1
        level = {s: c for s, c in counts.items() if c >= threshold}
    return result


def association_rules(freq: dict[frozenset, int], min_confidence: float) -> dict[tuple, float]:
    rules = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = c / freq[x]
            if conf >= min_confidence:
                rules[(tuple(sorted(x)), y)] = conf
    return rules
