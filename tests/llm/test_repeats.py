import numpy as np

from martwright.llm.repeats import find_repeated
from martwright.llm.words import mix


def test_few_keys_leave_a_small_sketch(spark):
    def keys(batch):
        yield mix(batch.column("key").to_numpy().view(np.uint64))

    rows = spark.range(3000).selectExpr("id % 2900 as key")
    found = find_repeated(rows, keys, 24, depth=2, many=3)
    own = mix(np.arange(2900, dtype=np.uint64))
    assert found.packed.nbytes == found.many.nbytes < 1 << 18
    assert found.maybe(own[:100]).all() and found.maybe(own[100:]).mean() < 0.01
    assert not found.common(own).any()
