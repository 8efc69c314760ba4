"""Sending an increment to a message target: order, failures and what they do to the cursor."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from inflow.plans import capture_jobs
from inflow.sources.ledger import CursorLedger
from inflow.sources.tables import read_table
from inflow.sources.topics import file_target, file_topic_read, kafka_target
from tests import brute
from tests import reference_decoder as R


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_messages_go_out_oldest_first_within_each_partition(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    sent = capture_jobs.publish_increment_to_broker(spark, folder, file_target(f"{tmp_path}/topic", partitions=3)).collect()
    cursor = brute.cursor(brute.load(folder, "capture_runs"))
    pending = [r for r in brute.load(folder, "source_orders") if r["created_at"] is not None and r["created_at"] > cursor]
    pending.sort(key=lambda r: (r["created_at"], r["order_id"]))
    assert [(r["position"], r["order_id"]) for r in sorted(sent)] == [(i + 1, r["order_id"]) for i, r in enumerate(pending)]
    assert all(R.decode(r["value"].encode())["order_id"] == r["order_id"] for r in sent)
    written, homes = {}, {}
    for file in glob.glob(f"{tmp_path}/topic/*.parquet"):
        for m in pq.read_table(file).to_pylist():
            written.setdefault(m["partition"], []).append(m["offset"])
            assert homes.setdefault(m["partition"], file) == file
    assert all(offsets == sorted(offsets) for offsets in written.values())
    assert sum(map(len, written.values())) == len(pending)


def test_a_failed_send_keeps_the_cursor_and_is_repeated_whole(spark, small, tmp_path):
    source, ledger = read_table(spark, small, "source_orders"), CursorLedger(spark, f"{tmp_path}/ledger")
    before = ledger.state()
    write = file_target(f"{tmp_path}/topic")

    def broken(messages):
        write(messages.where("position <= 10"))
        raise ConnectionError("made-up failure after ten messages")

    for target, error in ((broken, ConnectionError), (kafka_target("nowhere:9092", "orders"), AnalysisException)):
        with pytest.raises(error):
            capture_jobs.publish_increment(source, ledger, target, f"{tmp_path}/stage")
        assert ledger.state() == before
    sent = capture_jobs.publish_increment(source, ledger, write, f"{tmp_path}/stage").count()
    assert file_topic_read(spark, f"{tmp_path}/topic").count() == sent + 10
    runs = ledger.runs().count()
    assert capture_jobs.publish_increment(source, ledger, broken, f"{tmp_path}/stage").count() == 0  # nothing left to send
    assert ledger.runs().count() == runs == 1
