"""Declared schemas of the input tables and readers for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Sensor columns of the wide export, in file order after the keys.
EXPORT_SENSORS = (
    "ash_feeder_pv",
    "feed_pv",
    "belt_speed_pv",
    "belt_gap",
    "hv_neg_ma",
    "hv_pos_ma",
    "hv_neg_kv",
    "hv_pos_kv",
    "e1_torque",
    "e2_torque",
    "ambient_temp",
    "feed_rh",
    "feed_temp",
    "slave_belt_speed",
    "min_blower_press",
    "min_pump_amps",
    "car_blower_press",
    "car_pump_amps",
    "ambient_rh",
    "trans_air_rh",
    "trans_air_temp",
    "m1_speed",
    "belt_ft",
)
# Lab columns of the wide export: entered by hand, null means "no sample".
EXPORT_LABS = ("q_y", "q_p_loi", "q_c_loi", "q_f_loi", "q_pc_loi", "q_c_fi", "q_f_fi", "q_p_fi")
EXPORT_DOUBLES = EXPORT_SENSORS + EXPORT_LABS

SEPARATOR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in EXPORT_DOUBLES],
    ]
)

HISTORIAN_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

TAG_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("variable_name", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("eng_unit", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

TAG_MAP_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("historian_tag", T.StringType()),
        T.StructField("opc_tag", T.StringType()),
    ]
)

LAG_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("lag_window", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SEPARATORS_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("line_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("nominal_feed_tph", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

SCHEMAS = {
    "separator_log": SEPARATOR_LOG_SCHEMA,
    "historian_readings": HISTORIAN_SCHEMA,
    "tag_catalog": TAG_CATALOG_SCHEMA,
    "tag_map": TAG_MAP_SCHEMA,
    "lag_spec": LAG_SPEC_SCHEMA,
    "separators": SEPARATORS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` with its declared schema.

    Declaring the schema avoids inference, and Parquet column pruning and
    filter push-down still apply to the projection that follows.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_separator_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "separator_log")


def read_historian(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "historian_readings")
