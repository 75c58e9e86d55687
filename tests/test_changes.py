"""Loads of corrected deliveries against a star schema built anew, and as-of
joins against a look at every record."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators.asof import next_after
from quayside.plans import changes, star
from quayside.plans.common import open_run
from quayside.sources.terminal import Terminal
from tests.helpers import bag, spark_bag


def test_changed_delivery_equals_a_new_build(spark, sf001):
    t = Terminal.read(spark, sf001)
    odd = F.col("ITEM_KEY") % 10
    first = t.replace(
        item=t.item.filter(odd != 3).withColumn("FEL", F.when(odd == 4, "E").otherwise(F.col("FEL"))),
        item_location=t.item_location.union(t.item_location.filter(odd == 5)), item_oog=t.item_oog.filter(odd != 6),
    )
    warehouse = open_run(spark, "changes")
    assert changes.load_delivery(warehouse, first) is None
    before = spark_bag(warehouse.read("f_transact").select(*star.F_TRANSACT_COLUMNS))
    changed = changes.load_delivery(warehouse, t).collect()
    rebuilt = star.build_star_schema(spark, sf001)
    after = spark_bag(warehouse.read("f_transact").select(*star.F_TRANSACT_COLUMNS))
    assert after == spark_bag(rebuilt)
    assert spark_bag(warehouse.read("d_location")) == spark_bag(star.build_stack_dimension(spark, sf001))

    old, new = ({row[:5]: row[5:] for row in rows} for rows in (before, after))
    want = [(*cell, *[x for pair in zip(old.get(cell, (0, 0)), new.get(cell, (0, 0))) for x in pair]) for cell in old.keys() | new.keys() if old.get(cell) != new.get(cell)]
    assert changed and bag(map(tuple, changed)) == bag(want)
    # The same delivery again: nothing is computed anew, and nothing changes.
    assert changes.load_delivery(warehouse, t).count() == 0
    assert spark_bag(warehouse.read("f_transact").select(*star.F_TRANSACT_COLUMNS)) == after


def test_next_after_equals_a_look_at_every_record(spark):
    rng = random.Random(6)
    moment = lambda: dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 12), microseconds=rng.randrange(2)) if rng.random() > 0.05 else None
    moments = list({(rng.choice([1, 2, 3, None]), moment()) for _ in range(150)})
    records = [(rng.choice([1, 1, 2, 4, None]), moment(), rng.choice(["a", "b", "é", "", None])) for _ in range(150)]
    want = []
    for key, at in moments:
        later = [(t, v) for k, t, v in records if key is not None and at and k == key and t and t > at and v is not None]
        if later:
            want.append((key, at, min(later)[1]))
    got = next_after(
        spark.createDataFrame(moments, "K long, TS timestamp_ntz"), spark.createDataFrame(records, "K long, TS timestamp_ntz, V string"),
        "K", "TS", "V", F.to_date("TS"),
    )
    assert spark_bag(got) == bag(want)
