"""Late landings caught up with, bad loads rolled back, and counts kept while
responses arrive.  All rows are made up for the tests."""

import datetime as dt
import json

from strata.operators.profiling import exact_quantiles
from strata.plans.restore import restore_silver
from strata.sources.api import RESPONSE_LOG_SCHEMA
from strata.sources.tables import read_table
from strata.streaming.live_counts import read_live_counts, run_live_counts


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def body(*ids):
    return json.dumps([{"id": i, "state": "Ohio", "brewery_type": "micro"} for i in ids])


def counts(gold):
    return {r.processing_date: r.brewery_count for r in gold.collect()}


def test_live_counts_follow_responses_in_any_order_and_survive_repeats(spark, scratch):
    log, root = f"{scratch}/log", f"{scratch}/live"

    def arrive(*rows):
        data = [
            (request, "2024-01-01", page, 50, 1, at(1, request), status, None, text) for request, page, status, text in rows
        ]
        spark.createDataFrame(data, RESPONSE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        run_live_counts(spark, log, root)
        return counts(read_live_counts(spark, root))

    assert arrive((3, 2, 200, body("c")), (1, 1, 200, body("a", "b"))) == {"2024-01-01": 3}
    assert arrive((3, 2, 200, body("c")), (2, 1, 500, None)) == {"2024-01-01": 3}  # delivered twice, and a failure
    assert arrive((5, 1, 200, body("a"))) == {"2024-01-01": 2}  # fetched again
    assert arrive((4, 1, 200, body("a", "b", "c", "d"))) == {"2024-01-01": 2}  # an older response, late
    assert arrive((6, 2, 200, "[]"), (7, 3, 200, body("z"))) == {"2024-01-01": 1}  # page 2 is the end now
    assert arrive((8, 1, 200, "[{")) == {}  # the latest body counts, readable or not
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_quantiles_are_exact_for_groups_of_every_size(spark):
    sizes = [1, 2, 3, 4, 5, 7, 10, 99, 1000]
    rows = [(n, float((i * 7919) % n)) for n in sizes for i in range(n)]
    df = spark.createDataFrame(rows, "g int, v double")
    for accuracy in (100, 100_000):
        found = exact_quantiles(df, "v", ["g"], [0.0, 0.25, 0.75, 1.0], accuracy).collect()
        assert len(found) == len(sizes)
        for r in found:
            for p, q in zip((0.0, 0.25, 0.75, 1.0), (r.q0, r.q1, r.q2, r.q3)):
                ordered = sorted(v for n, v in rows if n == r.g)
                low = int(p * (r.g - 1))
                high = min(low + 1, r.g - 1)
                assert abs(q - (ordered[low] + (p * (r.g - 1) - low) * (ordered[high] - ordered[low]))) < 1e-9
