"""The feed publisher hands connection options to the Kafka connector."""

from __future__ import annotations

import tempfile

from feedlens.streaming import feed_publisher

from conftest import sf_dir


def test_kafka_options_reach_the_connector(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(feed_publisher, "publish_kafka", lambda rows, *args: calls.append((rows.count() > 0, *args)))
    secured = {"kafka.security.protocol": "SASL_SSL"}
    write = feed_publisher.publish_writer(tempfile.mkdtemp(prefix="feedlens-publish-"), kafka_servers="broker:9093",
                                          kafka_options=secured)
    write(spark.read.parquet(sf_dir("sf0.001") + "/feed_polls.parquet"), 0)
    assert calls == [(True, "broker:9093", "articles", secured)]
