import tempfile

import pytest
from pyspark.sql import functions as F

from coldtrail import schemas
from coldtrail.session import DEFAULT_CONF, adaptive_batch, keep_stream_state_on_disk

STORE = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def other(spark):
    return spark.newSession()


def test_stream_state_goes_to_disk_unless_another_store_is_named(other):
    bounded = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"
    other.conf.unset(bounded)
    other.conf.set(STORE, "another.Store")
    keep_stream_state_on_disk(other)
    assert other.conf.get(STORE) == "another.Store" and other.conf.get(bounded) == "true"
    other.conf.unset(STORE)
    keep_stream_state_on_disk(other)
    assert other.conf.get(STORE) == DEFAULT_CONF[STORE]


def test_micro_batches_of_a_stateful_stream_are_planned_adaptively(spark):
    root, seen = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    spark.range(9).select(F.lit(0).alias("partition"), F.col("id").alias("offset")).write.parquet(f"{root}/in")
    rows = spark.readStream.schema(schemas.struct(("partition", schemas.I), ("offset", schemas.L))).parquet(f"{root}/in")

    def write(batch, _):
        key = "spark.sql.adaptive.enabled"
        before = batch.sparkSession.conf.get(key)
        with adaptive_batch(batch):
            inside = batch.sparkSession.conf.get(key)
            count = batch.groupBy("partition").count().collect()[0]["count"]
        seen.append((before, inside, batch.sparkSession.conf.get(key), count))

    (rows.dropDuplicates(["offset"]).writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/ck")
     .trigger(availableNow=True).start().awaitTermination())
    assert seen == [("false", "true", "false", 9)]
