"""Distributed scans over ordered series.

Telemetry is a handful of very long series: one separator may hold a large
share of all rows.  A window partitioned by the asset alone would put each
series in a single task, so no operator here does that.  Instead:

* **Bucketed prefix scans.**  Rows are cut into buckets that follow the
  order (for example one hour of readings).  Each bucket is scanned on its
  own, a one-row summary per bucket is built, the small summary table is
  scanned to give each bucket its carry-in from all earlier buckets, and the
  carry is joined back.  This serves forward and backward fills, running
  counts, positions and the previous or next row across any gap.
* **Halo windows.**  For look-ups a bounded number of rows or seconds away,
  rows are cut into fixed blocks and the few rows near a block edge are
  copied into the neighbouring block, so plain window functions see every
  row they need.  Copies are dropped afterwards.

Both keep every task bounded by the bucket or block size however skewed the
assets are, and all work stays in built-in, code-generated expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MICROS, micros

BUCKET = "_scan_bucket"
#: Column with the hour of ``ts`` (hours since 1970) in tables that are kept in buckets of asset and hour.
HOUR = "_hour"
HOUR_S = 3600
#: Number of the run of a series that a row belongs to.  Runs follow the order, so at most one reaches a bucket from the bucket before.
RUN = "session_id"


def hour_of(ts: str | Column = "ts") -> Column:
    """Hours since 1970 of a timestamp."""
    return F.floor(micros(ts) / F.lit(HOUR_S * MICROS)).cast("long")


@dataclass(frozen=True)
class Ordering:
    """How rows form series: the series keys, a unique order and its buckets.

    ``order`` must be unique within ``keys``.  ``bucket`` is an expression
    that never decreases along the order; rows with equal keys and bucket
    are scanned together, so it bounds the size of a task.  Where a table
    already has the bucket as ``column`` that one is used, so that a table
    kept in such buckets is scanned without a shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    bucket: Column
    column: str | None = None

    def with_keys(self, *extra: str) -> "Ordering":
        return Ordering(tuple(self.keys) + tuple(extra), self.order, self.bucket, self.column)


def by_time(keys: tuple[str, ...] | list[str], ts: str = "ts", bucket_s: int = HOUR_S) -> Ordering:
    """Series ordered by a unique timestamp, scanned in buckets of ``bucket_s`` seconds."""
    stored = HOUR if ts == "ts" and bucket_s == HOUR_S else None
    return Ordering(tuple(keys), (ts,), F.floor(micros(ts) / F.lit(bucket_s * MICROS)).cast("long"), stored)


def by_number(keys: tuple[str, ...] | list[str], column: str, bucket_size: int = 100_000) -> Ordering:
    """Series ordered by a unique integer such as an export line number."""
    return Ordering(tuple(keys), (column,), F.floor(F.col(column) / F.lit(bucket_size)).cast("long"))


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def in_buckets(df: DataFrame, o: Ordering) -> DataFrame:
    """``df`` with the bucket of each row in ``BUCKET``."""
    return df.withColumn(BUCKET, F.col(o.column) if o.column in df.columns else o.bucket)


def _order_key(o: Ordering) -> Column:
    """The order as one value; a single column stays plain, which aggregates by hash instead of sorting."""
    return F.col(o.order[0]) if len(o.order) == 1 else F.struct(*[F.col(c) for c in o.order])


def _order_cols(o: Ordering, reverse: bool) -> list[Column]:
    return [F.col(c).desc() if reverse else F.col(c).asc() for c in o.order]


def _local_window(o: Ordering, reverse: bool):
    return Window.partitionBy(*o.keys, BUCKET).orderBy(*_order_cols(o, reverse))


def _summary_window(o: Ordering, reverse: bool):
    return Window.partitionBy(*o.keys).orderBy(F.col(BUCKET).desc() if reverse else F.col(BUCKET).asc())


def _goes_on(o: Ordering, reverse: bool = False) -> Column:
    """Whether the series or run was in an earlier bucket, too."""
    return F.lag(F.lit(True)).over(_summary_window(o, reverse)).isNotNull().alias("_goes_on")


def _with_carry(d: DataFrame, carry: DataFrame, o: Ordering) -> DataFrame:
    """Join each bucket's carry-in.

    The one run that goes on from the bucket before is looked up by series and
    bucket, so that rows stay where the table has them.
    """
    carry = carry.where("_goes_on").drop("_goes_on")
    if RUN not in o.keys:
        return d.join(carry, on=[*o.keys, BUCKET], how="left")
    values = [c for c in carry.columns if c not in (*o.keys, BUCKET)]
    by = [k for k in o.keys if k != RUN]
    d = d.join(carry.withColumnRenamed(RUN, "_carried_run"), on=[*by, BUCKET], how="left")
    return d.withColumns({c: F.when(F.col(RUN) == F.col("_carried_run"), F.col(c)) for c in values}).drop("_carried_run")


def running_last(
    df: DataFrame,
    o: Ordering,
    cols: Mapping[str, str | Column],
    reverse: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add columns holding the last non-null value of each expression so far.

    ``reverse`` scans from the end, giving the next non-null value at or after
    the row (a backward fill).  ``inclusive=False`` looks only at rows
    strictly before (after) the row.
    """
    names = list(cols)
    tmp = {n: f"_rl_v{i}" for i, n in enumerate(names)}
    d = in_buckets(df, o).withColumns({tmp[n]: _c(cols[n]) for n in names})
    w = _local_window(o, reverse).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumns({f"{t}_loc": F.last(F.col(t), ignorenulls=True).over(w) for t in tmp.values()})
    pick = F.min_by if reverse else F.max_by
    summary = d.groupBy(*o.keys, BUCKET).agg(*[pick(F.col(t), F.when(F.col(t).isNotNull(), _order_key(o))).alias(t) for t in tmp.values()])
    sw = _summary_window(o, reverse).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *o.keys, BUCKET, _goes_on(o, reverse), *[F.last(F.col(t), ignorenulls=True).over(sw).alias(f"{t}_in") for t in tmp.values()]
    )
    d = _with_carry(d, carry, o)
    d = d.withColumns({n: F.coalesce(F.col(f"{tmp[n]}_loc"), F.col(f"{tmp[n]}_in")) for n in names})
    drop = [BUCKET] + [x for t in tmp.values() for x in (t, f"{t}_loc", f"{t}_in")]
    return d.drop(*drop)


def running_sum(df: DataFrame, o: Ordering, cols: Mapping[str, str | Column], reverse: bool = False) -> DataFrame:
    """Add running sums (inclusive of the row) of numeric expressions; nulls count as 0."""
    names = list(cols)
    tmp = {n: f"_rs_v{i}" for i, n in enumerate(names)}
    d = in_buckets(df, o).withColumns({tmp[n]: F.coalesce(_c(cols[n]), F.lit(0)) for n in names})
    w = _local_window(o, reverse).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"{t}_loc": F.sum(F.col(t)).over(w) for t in tmp.values()})
    summary = d.groupBy(*o.keys, BUCKET).agg(*[F.sum(t).alias(t) for t in tmp.values()])
    sw = _summary_window(o, reverse).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*o.keys, BUCKET, _goes_on(o, reverse), *[F.coalesce(F.sum(t).over(sw), F.lit(0)).alias(f"{t}_in") for t in tmp.values()])
    d = _with_carry(d, carry, o)
    d = d.withColumns({n: F.col(f"{tmp[n]}_loc") + F.coalesce(F.col(f"{tmp[n]}_in"), F.lit(0)) for n in names})
    drop = [BUCKET] + [x for t in tmp.values() for x in (t, f"{t}_loc", f"{t}_in")]
    return d.drop(*drop)


def running_max(df: DataFrame, o: Ordering, cols: Mapping[str, str | Column], inclusive: bool = True) -> DataFrame:
    """Add the running maximum of each expression so far (strictly before the row with ``inclusive=False``)."""
    names = list(cols)
    tmp = {n: f"_rm_v{i}" for i, n in enumerate(names)}
    d = in_buckets(df, o).withColumns({tmp[n]: _c(cols[n]) for n in names})
    w = _local_window(o, False).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumns({f"{t}_loc": F.max(F.col(t)).over(w) for t in tmp.values()})
    summary = d.groupBy(*o.keys, BUCKET).agg(*[F.max(t).alias(t) for t in tmp.values()])
    sw = _summary_window(o, False).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*o.keys, BUCKET, _goes_on(o), *[F.max(t).over(sw).alias(f"{t}_in") for t in tmp.values()])
    d = _with_carry(d, carry, o)
    d = d.withColumns({n: F.greatest(F.col(f"{tmp[n]}_loc"), F.col(f"{tmp[n]}_in")) for n in names})
    drop = [BUCKET] + [x for t in tmp.values() for x in (t, f"{t}_loc", f"{t}_in")]
    return d.drop(*drop)


def with_neighbour(df: DataFrame, o: Ordering, cols: Mapping[str, str | Column], reverse: bool = False) -> DataFrame:
    """Add each expression's value on the previous row (next row with ``reverse``).

    The neighbour is found across any gap: the first row of a bucket takes
    the last row of the nearest earlier non-empty bucket.  NULL on the first
    (last) row of a series.
    """
    names = list(cols)
    tmp = {n: f"_nb_v{i}" for i, n in enumerate(names)}
    d = in_buckets(df, o).withColumns({tmp[n]: _c(cols[n]) for n in names})
    w = _local_window(o, reverse)
    d = d.withColumn("_nb_first", F.lag(F.lit(1), 1).over(w).isNull())
    d = d.withColumns({f"{t}_loc": F.lag(F.col(t), 1).over(w) for t in tmp.values()})
    pick = F.min_by if reverse else F.max_by
    summary = d.groupBy(*o.keys, BUCKET).agg(*[pick(F.col(t), _order_key(o)).alias(t) for t in tmp.values()])
    sw = _summary_window(o, reverse)
    carry = summary.select(*o.keys, BUCKET, _goes_on(o, reverse), *[F.lag(F.col(t), 1).over(sw).alias(f"{t}_in") for t in tmp.values()])
    d = _with_carry(d, carry, o)
    d = d.withColumns(
        {n: F.when(F.col("_nb_first"), F.col(f"{tmp[n]}_in")).otherwise(F.col(f"{tmp[n]}_loc")) for n in names}
    )
    drop = [BUCKET, "_nb_first"] + [x for t in tmp.values() for x in (t, f"{t}_loc", f"{t}_in")]
    return d.drop(*drop)


def add_position(df: DataFrame, o: Ordering, name: str = "pos") -> DataFrame:
    """Dense 0-based position of each row within its series."""
    d = in_buckets(df, o)
    d = d.withColumn("_ap_loc", F.row_number().over(_local_window(o, False)) - 1)
    summary = d.groupBy(*o.keys, BUCKET).agg(F.count(F.lit(1)).alias("_ap_n"))
    sw = _summary_window(o, False).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*o.keys, BUCKET, _goes_on(o), F.coalesce(F.sum("_ap_n").over(sw), F.lit(0)).alias("_ap_in"))
    d = _with_carry(d, carry, o)
    return d.withColumn(name, (F.col("_ap_loc") + F.coalesce(F.col("_ap_in"), F.lit(0))).cast("long")).drop(BUCKET, "_ap_loc", "_ap_in")


def count_steps(
    df: DataFrame,
    o: Ordering,
    name: str,
    values: Mapping[str, str | Column],
    step: Callable[[Mapping[str, Column], Mapping[str, Column]], Column],
) -> DataFrame:
    """``1 +`` the number of rows so far at which ``step(previous, current)`` holds.

    ``values`` names the expressions the rule compares; ``step`` receives two
    mappings from those names to the previous row's and the current row's
    values.  The first row of a series never steps.
    """
    cur = {k: f"_cs_c_{i}" for i, k in enumerate(values)}
    prev = {k: f"_cs_p_{i}" for i, k in enumerate(values)}
    d = df.withColumns({cur[k]: _c(v) for k, v in values.items()})
    d = with_neighbour(d, o, {**{prev[k]: F.col(cur[k]) for k in values}, "_cs_prev_exists": F.lit(True)})
    flag = F.when(
        F.col("_cs_prev_exists").isNotNull()
        & F.coalesce(step({k: F.col(prev[k]) for k in values}, {k: F.col(cur[k]) for k in values}), F.lit(False)),
        1,
    ).otherwise(0)
    d = d.withColumn("_cs_flag", flag)
    d = running_sum(d, o, {"_cs_sum": "_cs_flag"})
    d = d.withColumn(name, (F.col("_cs_sum") + 1).cast("long"))
    return d.drop(*cur.values(), *prev.values(), "_cs_prev_exists", "_cs_flag", "_cs_sum")


def _explode_copies(df: DataFrame, copies: Column) -> DataFrame:
    d = df.withColumn("_halo", F.explode(F.filter(copies, lambda x: x.isNotNull())))
    return d.withColumn("_halo_block", F.col("_halo").getField("b")).withColumn("_halo_own", F.col("_halo").getField("own")).drop("_halo")


def rows_window(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    pos: str,
    columns: Callable[[Window], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
    block_rows: int = 1 << 18,
) -> DataFrame:
    """Window functions reaching up to ``before`` rows back and ``after`` rows ahead.

    Rows are cut into blocks of ``block_rows`` consecutive positions; rows
    within reach of a block edge are copied into the neighbouring block.
    ``columns(w)`` returns the new columns computed over ``w``, a window
    partitioned by series and block and ordered by position.
    """
    if max(before, after) > block_rows:
        raise ValueError("reach exceeds the block size")
    p = F.col(pos)
    size = F.lit(block_rows)
    blk = F.floor(p / size).cast("long")
    off = p - blk * size
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("own")),
        F.when(F.lit(before > 0) & (off >= F.lit(block_rows - before)), F.struct((blk + 1).alias("b"), F.lit(False).alias("own"))),
        F.when(F.lit(after > 0) & (off < F.lit(after)) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(False).alias("own"))),
    )
    d = _explode_copies(df, copies)
    w = Window.partitionBy(*keys, "_halo_block").orderBy(p)
    d = d.withColumns(dict(columns(w)))
    return d.where(F.col("_halo_own")).drop("_halo_block", "_halo_own")


def time_window(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    ts: str,
    columns: Callable[[Window, str], Mapping[str, Column]],
    ahead_s: float = 0,
    behind_s: float = 0,
    bucket_s: int = 3600,
) -> DataFrame:
    """Window functions over time ranges reaching ``behind_s`` back and ``ahead_s`` ahead.

    Rows are cut into buckets of ``bucket_s`` seconds and rows near a bucket
    edge are copied into the neighbour.  ``columns(w, us)`` gets a window
    partitioned by series and bucket, ordered by ``us``, the microsecond
    column to use for ``rangeBetween`` frames.
    """
    if max(ahead_s, behind_s) > bucket_s:
        raise ValueError("reach exceeds the bucket width")
    width = bucket_s * MICROS
    us = micros(ts)
    blk = F.floor(us / F.lit(width)).cast("long")
    start = blk * F.lit(width)
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("own")),
        F.when(F.lit(ahead_s > 0) & (us - start <= F.lit(int(ahead_s * MICROS))), F.struct((blk - 1).alias("b"), F.lit(False).alias("own"))),
        F.when(
            F.lit(behind_s > 0) & (start + F.lit(width) - us <= F.lit(int(behind_s * MICROS))),
            F.struct((blk + 1).alias("b"), F.lit(False).alias("own")),
        ),
    )
    d = _explode_copies(df.withColumn("_tw_us", us), copies)
    w = Window.partitionBy(*keys, "_halo_block").orderBy("_tw_us")
    d = d.withColumns(dict(columns(w, "_tw_us")))
    return d.where(F.col("_halo_own")).drop("_halo_block", "_halo_own", "_tw_us")
