from pyspark.sql import SparkSession

from tallymill.checkpoints import snapshot
from tallymill.session import clone_session

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_cloned_session_inherits_settings_and_isolates_overrides(spark, configure):
    configure("spark.tallymill.example", "inherited")
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    cloned_session = clone_session(spark, {SHUFFLE_PARTITIONS_SETTING: "3"})
    assert (
        cloned_session.conf.get("spark.tallymill.example"),
        cloned_session.conf.get(SHUFFLE_PARTITIONS_SETTING),
    ) == ("inherited", "3")

    df = snapshot(cloned_session.range(5)).read_in(spark)
    assert df.sparkSession is spark and df.count() == 5
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        == SparkSession.active().conf.get(SHUFFLE_PARTITIONS_SETTING)
        == original_partitions
    )
