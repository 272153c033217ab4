"""Tests for Kafka consumer options and record serialization that do not need a broker."""

from pyspark.sql.functions import current_timestamp, lit

from shoptrail.sources import topics
from tests.compare import assert_same_rows
from tests.made_up import make_df


def test_consumer_options():
    brokers = topics.kafka_brokers("kafka://one:9093,two:9094")
    options = topics.build_consumer_options(
        brokers, "shop_web,shop_app,shop_web", batch_limit=500
    )
    assert options["kafka.bootstrap.servers"] == "one:9093,two:9094"
    assert options["subscribe"] == "shop_web,shop_app"
    assert options["maxOffsetsPerTrigger"] == "500"
    for starting_offsets in ("earliest", "latest", '{"shop_web": {"0": 23}}'):
        offset_options = topics.build_consumer_options(
            brokers, "shop_web", start=topics.parse_start(starting_offsets)
        )
        assert offset_options["startingOffsets"] == starting_offsets
    assert topics.kafka_brokers("hdfs://cluster/topics") is None


def test_kafka_record_round_trip_preserves_lines(spark):
    lines = [("",), (" padded\t雨伞𠀀 ",), ("twice",), ("twice",)]
    produced_df = topics.to_kafka_records(
        make_df(spark, "line string", lines), "shop_web"
    )
    assert produced_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    metadata_columns = {
        "partition": lit(0),
        "offset": lit(7),
        "timestamp": current_timestamp(),
    }
    consumed_df = topics.from_kafka_records(produced_df.withColumns(metadata_columns))
    assert consumed_df.dtypes == make_df(spark, "log_messages", []).dtypes
    assert_same_rows(topics.decode_records(consumed_df).select("line"), lines)
