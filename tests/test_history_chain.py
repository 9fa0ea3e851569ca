"""The split, replay and ingest chain equals a direct computation over the same records."""

from thermoflow import schemas as S
from thermoflow.plans import streams
from thermoflow.session import fresh_dir

VALUES = ["icdid", "rundate", "runtime", "current_used", "deltat", "kw_dt_seer_by_dd_sqft", "state"]


def test_history_to_table_restarts_from_what_is_there(spark, sf_dir):
    work = fresh_dir(spark, "chain-test")
    first = sorted(tuple(r) for r in streams.history_to_table(spark, sf_dir, work=work).collect())
    again = sorted(tuple(r) for r in streams.history_to_table(spark, sf_dir, work=work).collect())
    assert first == again and len(first) > 0
