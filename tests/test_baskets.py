import itertools
import random
from collections import Counter

import pytest

from martwright.plans.baskets import pair_counts


@pytest.mark.parametrize("least,block", [(1, 2), (2, 3), (3, 128)])
def test_pairs_equal_a_plain_count(spark, least, block):
    rng = random.Random(least)
    baskets = {i: {rng.randint(1, 25) for _ in range(rng.choice([1, 2, 3, 9]))} for i in range(80)}
    # One huge basket, and many equal ones.
    baskets |= {1000: set(range(1, 60))} | {2000 + i: {3, 4, 5} for i in range(40)}
    rows = [(b, i) for b, items in baskets.items() for i in items] * 2
    got = {tuple(r) for r in pair_counts(spark.createDataFrame(rows, "b int, i bigint"), ["b"], "i", least, block).collect()}
    held = Counter(i for items in baskets.values() for i in items)
    pairs = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    assert got == {(a, b, n, held[a], held[b]) for (a, b), n in pairs.items() if n >= least}
