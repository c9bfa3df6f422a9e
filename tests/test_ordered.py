"""The distributed running maximum equals a sequential scan."""

import random

from eventide.operators.ordered import exclusive_running_max


def test_matches_sequential_scan(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        t = rnd.choice([1, 1, 1, 2, 3]) if i % 3 else rnd.randrange(50)
        rows.append((t, i, None if i % 17 == 0 else rnd.randrange(10_000)))
    df = spark.createDataFrame(rows, "t int, i int, v int")
    got = {r.i: r.prior_max for r in exclusive_running_max(df, "v", ["t", "i"], slices=7).collect()}
    best = None
    for t, i, v in sorted(rows):
        assert got[i] == best, (t, i)
        if v is not None:
            best = v if best is None else max(best, v)
