"""What the telemetry load sets aside: lines without a time and headers without a name."""

from __future__ import annotations

from ashsense import session
from ashsense.plans import telemetry
from ashsense.sources import metadata
from ashsense.sources.tables import read_table

from conftest import assert_same, duck


def test_lines_without_a_time_are_quarantined_whole(spark, odd):
    assert_same(telemetry.quarantined_from(spark, odd), duck(odd), "SELECT * FROM separator_log WHERE ts IS NULL")


def test_unnamed_headers_are_reported(spark, odd):
    assert [r.header for r in telemetry.unmapped_from(spark, odd).collect()] == ["aux_channel"]


def test_the_latest_map_line_supplies_a_shared_name(spark):
    tag_map = spark.createDataFrame([(1, "b_header", "T1"), (3, "a_header", "T1"), (2, "c_header", "T1")], "line_no long, historian_tag string, opc_tag string")
    catalog = spark.createDataFrame([("speed", "T1", "pv")], "name string, variable_name string, property string")
    assert metadata.header_names(tag_map, catalog) == {"a_header": "speed"}


def test_a_header_without_a_catalog_tag_is_unmapped(spark, odd):
    log, tag_map, catalog = (read_table(spark, odd, t) for t in ("separator_log", "tag_map", "tag_catalog"))
    loaded = telemetry.load_telemetry(log, tag_map.where("historian_tag <> 'belt_gap'"), catalog)
    assert "belt_gap" in loaded.unmapped_headers and "belt_gap" not in loaded.telemetry.columns


def test_names_that_any_other_tag_has_come_last(spark):
    tag_map = spark.createDataFrame([(1, "h1", "T1"), (2, "h2", "T2")], "line_no long, historian_tag string, opc_tag string")
    rows = [("alpha", "T1", "pv"), ("beta", "T1", "pv"), ("alpha", "T9", "sp"), ("delta", "T2", "pv"), ("gamma", "T2", "pv"), ("gamma", "T2", "sp")]
    catalog = spark.createDataFrame(rows, "name string, variable_name string, property string")
    assert metadata.header_names(tag_map, catalog) == {"h1": "beta", "h2": "delta"}


def test_a_header_that_the_export_lacks_takes_no_name(spark):
    tag_map = spark.createDataFrame([(1, "old", "T1"), (2, "new", "T1")], "line_no long, historian_tag string, opc_tag string")
    catalog = spark.createDataFrame([("speed", "T1", "pv")], "name string, variable_name string, property string")
    assert metadata.header_names(tag_map, catalog, ["old"]) == {"old": "speed"}


def test_lasting_tables_are_found_without_the_memory_of_this_run(spark, odd, monkeypatch):
    written = telemetry.telemetry_from(spark, odd)
    monkeypatch.setattr(session, "_STAGES", {})
    found = session.lasting_table(spark, "telemetry", telemetry.table_inputs(odd))
    assert sorted(found.inputFiles()) == sorted(written.inputFiles())
    assert session.lasting_table(spark, "telemetry", ("nowhere",)) is None
