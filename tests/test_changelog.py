"""The log of micro-batch changes: its readers see the latest attempts, in place."""

from quayside.sources.changelog import ChangeLog
from tests.helpers import spark_bag


def test_reading_a_change_log_moves_no_rows(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"))
    log.write_batch(spark.range(3), 0)
    log.write_batch(spark.range(2), 0)  # a replay replaces its first attempt
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in log.log()._jdf.queryExecution().executedPlan().toString()
        assert spark_bag(log.log().select("id")) == {(0,): 1, (1,): 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
