"""Jobs over a store written once by the batch ingest equal jobs over raw messages."""

from __future__ import annotations

import tempfile

from wattline.operators import alarms, energy
from wattline.plans.base import Fleet, StoredFleet
from wattline.streaming.ingest import run_batch_ingest


def test_store_answers_like_raw_messages(spark, odd_dir):
    raw = Fleet(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="store-")
    run_batch_ingest(spark, raw.messages, root, raw.devices, raw.rpc_log)
    stored = StoredFleet(spark, odd_dir, root)
    pairs = [
        (energy.energy_rollup(stored.history, stored.devices, "month", as_of="2026-03-15T12:00:00Z"),
         energy.energy_rollup(raw.history, raw.devices, "month", as_of="2026-03-15T12:00:00Z")),
        (stored.snapshot.drop("seq"), raw.snapshot.drop("seq")),
        (stored.params.select("device_id", "para", "updated_at"), raw.params.select("device_id", "para", "updated_at")),
        (stored.open_alarms, raw.open_alarms),
        (stored.archive, raw.archive),
        (stored.settled, raw.settled),
        (stored.registered, raw.registered),
        (alarms.unhandled_alarm_counts(stored.open_alarms), alarms.unhandled_alarm_counts(raw.open_alarms)),
    ]
    for got, want in pairs:
        got = got.select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
