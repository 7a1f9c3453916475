"""Streaming jobs: any arrival order, split into batches, stopped and restarted, equal the batch results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from playcat.plans import catalog as cat
from playcat.plans import governance as gov
from playcat.plans import monitoring as mon
from playcat.streaming import catalog as scat
from playcat.streaming import quarantine as squar
from tests.conftest import assert_same_rows, duck

PARTS = 6


def _split_topic(src, folder, seed=7):
    """Write the topic's rows shuffled into PARTS files; return their paths in arrival order."""
    table = pq.read_table(src)
    order = table.to_pandas().sample(frac=1.0, random_state=seed).index.to_numpy()
    shuffled = table.take(order)
    folder.mkdir()
    size = -(-shuffled.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(shuffled.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive_in_two_runs(tmp_path, data_root, sf, run):
    """Run once over the first half of the files, then restart over all of them, then replay."""
    files = _split_topic(data_root / sf / "topic_messages.parquet", tmp_path / "all")
    topic = tmp_path / "topic"
    topic.mkdir()
    for p in files[: PARTS // 2]:
        p.rename(topic / p.name)
    run(str(topic))
    for p in files[PARTS // 2:]:
        p.rename(topic / p.name)
    run(str(topic))
    return run(str(topic))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stream_catalog_matches_batch(spark, data_root, tmp_path, sf):
    root = str(tmp_path / "out")
    prefix = f"t_{sf.replace('.', '_')}"

    def run(topic):
        return scat.run_stored_topic(spark, topic, root, prefix, max_files=1)

    publisher = _arrive_in_two_runs(tmp_path, data_root, sf, run)
    con = duck(data_root / sf, ["topic_messages"])
    assert_same_rows(publisher.table(spark, "catalog"), con.sql(cat.EARLIEST_CATALOG_SQL))
    assert_same_rows(
        publisher.table(spark, "entities"), con.sql(f"SELECT SOURCE, ID, NAME, URL FROM ({cat.EARLIEST_CATALOG_SQL})")
    )
    assert_same_rows(publisher.table(spark, "metrics"), con.sql(mon.RUN_METRICS_SQL))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stream_quarantine_matches_batch(spark, data_root, tmp_path, sf):
    registry = gov.read_registry(spark, str(data_root / sf / "schema_fields.parquet"))
    root = str(tmp_path / "out")

    def run(topic):
        return squar.run_quarantine(spark, topic, registry, root, max_files=1)

    path = _arrive_in_two_runs(tmp_path, data_root, sf, run)
    con = duck(data_root / sf, ["topic_messages", "schema_fields"])
    expected = con.sql(f"SELECT * FROM ({gov.VALIDATE_MESSAGES_SQL}) WHERE NOT valid")
    assert_same_rows(squar.read_quarantine(spark, path), expected)
    valid = spark.read.parquet(f"{root}/valid")
    assert valid.count() == con.sql(f"SELECT count(*) FROM ({gov.VALIDATE_MESSAGES_SQL}) WHERE valid").fetchall()[0][0]


@pytest.mark.parametrize("query, sql", [(scat.stream_catalog, scat.STREAM_CATALOG_SQL), (scat.stream_dedup, scat.STREAM_ENTITIES_SQL), (scat.stream_run_metrics, scat.STREAM_METRICS_SQL)])
def test_stream_takes_a_topic_of_several_files(spark, data_root, tmp_path, query, sql):
    _split_topic(data_root / "sf0.001" / "topic_messages.parquet", tmp_path / "topic_messages.parquet")
    assert_same_rows(query(spark, str(tmp_path)), duck(data_root / "sf0.001", ["topic_messages"]).sql(sql))


def test_quarantine_takes_a_topic_of_several_files(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    _split_topic(source / "topic_messages.parquet", tmp_path / "topic_messages.parquet")
    pq.write_table(pq.read_table(source / "schema_fields.parquet"), tmp_path / "schema_fields.parquet")
    expected = duck(source, ["topic_messages", "schema_fields"]).sql(squar.STREAM_QUARANTINE_SQL)
    assert_same_rows(squar.stream_message_quarantine(spark, str(tmp_path)), expected)
