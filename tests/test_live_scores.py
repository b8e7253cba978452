"""Live scores across batches and restarts, against the same steps over all lines at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from ashsense.operators import ordered
from ashsense.plans import models, streams
from ashsense.plans import telemetry as T
from ashsense.sources.tables import read_table


def test_scores_equal_those_of_one_batch_after_a_restart(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "separator_log")
    model_dir, source = str(tmp_path / "model"), tmp_path / "lines"
    models.save_model(models.fit_one_component(models.training_rows(T.clean_from(spark, sf0001))), model_dir)

    # Three files in order of time, cut in the middle of sessions.
    cuts = [r[0] for r in log.select(F.explode(F.percentile(F.unix_micros("ts"), F.array(F.lit(0.3), F.lit(0.7))))).collect()]
    part = F.when(F.unix_micros("ts") <= cuts[0], 0).when(F.unix_micros("ts") <= cuts[1], 1).otherwise(2)
    parts = [log.where("ts is not null").where(part == i).coalesce(1) for i in range(3)]
    for i in (0, 1):
        parts[i].write.mode("append").parquet(str(source))
        streams.stream_scores(spark, str(source), sf0001, model_dir, str(tmp_path / "live"))
    parts[2].write.mode("append").parquet(str(source))
    got = streams.stream_scores(spark, str(source), sf0001, model_dir, str(tmp_path / "live")).collect()

    loaded = T.load_telemetry(log, read_table(spark, sf0001, "tag_map"), read_table(spark, sf0001, "tag_catalog")).telemetry
    rows = ordered.forward_fill(loaded, ["asset_id"], list(models.FEATURES)).where(T.operating_condition())
    rows = ordered.sessionize_gap(rows, ["asset_id"], {"session_id": 10})
    want = {(r.asset_id, r.ts): r for r in models.score_one_component(rows, models.load_model(spark, model_dir)).collect()}
    assert len(got) == len(want) > 1000
    for r in got:
        same = want[r.asset_id, r.ts]
        assert r.session_id == same.session_id
        assert (r.prediction is None) == (same.prediction is None)
        assert r.prediction is None or abs(r.prediction - same.prediction) < 1e-9
    assert any(r.prediction is not None for r in got)
