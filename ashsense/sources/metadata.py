"""Tag metadata and lag specs: small tables resolved once on the driver.

The tag catalog, the export-header map and the lag spec have a fixed size
that does not grow with the telemetry, so the functions that need them as
plain Python (to name columns) collect them; everything else stays a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_feature_name, parse_lag_window
from .tables import LAG_SPEC_SCHEMA, TAG_CATALOG_SCHEMA, TAG_MAP_SCHEMA


def catalog_pv_tags(catalog: DataFrame, prop: str = "pv") -> DataFrame:
    """Catalog rows of one property (exact match), as (name, variable_name)."""
    return catalog.where(F.col("property") == F.lit(prop)).select("name", "variable_name")


def resolve_tag_map(tag_map: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each export header's live tag (the latest map line wins) and catalog name.

    An empty tag means the header is unmapped (NULL).  The name comes from
    the catalog's process-value row with exactly that tag.  Where the catalog
    lists one tag under several names, names that no other tag has in any
    catalog row come first, then alphabetical order decides.
    """
    live = tag_map.groupBy("historian_tag").agg(F.max_by("opc_tag", "line_no").alias("opc_tag"))
    live = live.withColumn("opc_tag", F.when(F.col("opc_tag") != "", F.col("opc_tag")))
    pv = catalog_pv_tags(catalog).where(F.col("name").isNotNull()).distinct()
    shared = catalog.groupBy("name").agg((F.count_distinct("variable_name") > 1).alias("_shared"))
    pv = pv.join(shared, "name").groupBy("variable_name").agg(F.min_by("name", F.struct("_shared", "name")).alias("name"))
    return live.join(pv, live.opc_tag == pv.variable_name, "left").select(live.historian_tag, live.opc_tag, pv.name)


def header_names(tag_map: DataFrame, catalog: DataFrame, exported: Sequence[str] | None = None) -> dict[str, str]:
    """Export header to catalog name, for headers that resolve to a name.

    Of headers with one name, that on the latest map line supplies it.  With
    ``exported``, only those headers take part.
    """
    if exported is not None:
        tag_map = tag_map.where(F.col("historian_tag").isin(list(exported)))
    lines = tag_map.groupBy("historian_tag").agg(F.max("line_no").alias("line_no"))
    named = resolve_tag_map(tag_map, catalog).where(F.col("name").isNotNull()).join(lines, "historian_tag")
    rows = named.groupBy("name").agg(F.max_by("historian_tag", F.struct("line_no", "historian_tag")).alias("header")).collect()
    return {r["header"]: r["name"] for r in rows}


def parse_lag_spec(spec: DataFrame, target: str | None = None) -> DataFrame:
    """Usable feature lines of a lag spec: (line_no, target, name, agg, lag, window, window_s, value).

    Lines with a missing score or lag-window, the period-number line and the
    target's own line are dropped.  ``target`` keeps one target's lines.
    """
    d = spec.where(F.col("value").isNotNull() & F.col("lag_window").isNotNull())
    d = d.where((F.col("feature") != "sample_period_no") & (F.col("feature") != F.col("target")))
    if target is not None:
        d = d.where(F.col("target") == F.lit(target))
    name, agg = parse_feature_name("feature")
    lag, window = parse_lag_window("lag_window")
    return d.select(
        "line_no",
        "target",
        name.alias("name"),
        agg.alias("agg"),
        lag.alias("lag"),
        window.alias("window"),
        (window * 10).alias("window_s"),
        "value",
    )


def spec_lines(spec: DataFrame, target: str) -> list[dict]:
    """The usable lines of one target as Python dicts, best first (by line number)."""
    d = parse_lag_spec(spec, target).withColumn("feature", F.concat_ws("_", "name", "agg"))
    return [r.asDict() for r in d.orderBy("line_no").collect()]


def read_tag_catalog_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A tag catalog exported as delimited text with a header."""
    return spark.read.csv(path, header=True, sep=sep, schema=TAG_CATALOG_SCHEMA, enforceSchema=False)


def read_tag_map_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A header map as delimited text: (historian tag, OPC tag), numbered by line."""
    raw = spark.read.csv(path, header=True, sep=sep).toDF("historian_tag", "opc_tag")
    raw = raw.withColumn("opc_tag", F.coalesce("opc_tag", F.lit("")))
    return raw.withColumn("line_no", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("long")).select(
        [f.name for f in TAG_MAP_SCHEMA]
    )


def read_lag_spec_csv(spark: SparkSession, path: str, target: str, sep: str = ";") -> DataFrame:
    """A lag spec written as text: index, Feature, lag_window, value.  Lines keep file order."""
    raw = spark.read.csv(path, header=True, sep=sep, inferSchema=False)
    cols = raw.columns
    d = raw.select(
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("long").alias("line_no"),
        F.lit(target).alias("target"),
        F.col(cols[1]).alias("feature"),
        F.col(cols[2]).alias("lag_window"),
        F.col(cols[3]).try_cast("double").alias("value"),
    )
    return d.select([f.name for f in LAG_SPEC_SCHEMA])
