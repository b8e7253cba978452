"""Jobs over the tag metadata: catalog process-value tags, the live header map and the lag spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.metadata import catalog_pv_tags, parse_lag_spec, resolve_tag_map
from ..sources.tables import read_table


def catalog_pv_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_pv_tags(read_table(spark, folder, "tag_catalog"))


def resolve_tag_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_tag_map(read_table(spark, folder, "tag_map"), read_table(spark, folder, "tag_catalog"))


def parse_lag_spec_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lag_spec(read_table(spark, folder, "lag_spec"))


# Expected-result SQL (DuckDB dialect) for the metadata jobs.

CATALOG_PV_TAGS_SQL = "SELECT name, variable_name FROM tag_catalog WHERE property = 'pv'"

RESOLVE_TAG_MAP_SQL = """WITH live AS (
  SELECT historian_tag, arg_max(opc_tag, line_no) AS opc_tag FROM tag_map GROUP BY historian_tag
), named AS (
  SELECT DISTINCT name, variable_name FROM tag_catalog WHERE property = 'pv' AND name IS NOT NULL
), pv AS (
  SELECT variable_name, arg_min(name, (shared, name)) AS name
  FROM named JOIN (SELECT name, count(DISTINCT variable_name) > 1 AS shared FROM tag_catalog GROUP BY name) USING (name)
  GROUP BY variable_name
)
SELECT live.historian_tag, nullif(live.opc_tag, '') AS opc_tag, pv.name
FROM live LEFT JOIN pv ON nullif(live.opc_tag, '') = pv.variable_name"""

PARSE_LAG_SPEC_SQL = """SELECT line_no, target,
  regexp_extract(feature, '^(.*)_([^_]*)$', 1) AS name,
  regexp_extract(feature, '^(.*)_([^_]*)$', 2) AS agg,
  CAST(split_part(lag_window, '_', 1) AS INTEGER) AS lag,
  CAST(split_part(lag_window, '_', 2) AS INTEGER) AS "window",
  CAST(split_part(lag_window, '_', 2) AS INTEGER) * 10 AS window_s,
  value
FROM lag_spec
WHERE value IS NOT NULL AND lag_window IS NOT NULL AND feature <> 'sample_period_no' AND feature <> target"""
