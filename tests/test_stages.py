"""Stage tables that only serve to build another one."""

from __future__ import annotations

import os

from ashsense.session import local_path, passing_stage, stage


def test_passing_stage_goes_unless_it_was_there_before(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)

    def build():
        return stage(spark, "passing", (source,), lambda: spark.range(5).selectExpr("id", "id % 2 AS part"), buckets=(2, "id", "part"))

    with passing_stage(spark, "passing", (source,)):
        folder = local_path(build().inputFiles()[0].rsplit("/", 1)[0])
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    kept = build()
    with passing_stage(spark, "passing", (source,)):
        build()
    assert kept.count() == 5
