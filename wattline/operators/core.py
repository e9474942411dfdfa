"""Generic DataFrame operators used by the market plans.

They are thin, declarative compositions of DataFrame methods so that Catalyst
keeps full freedom: filters reach the Parquet scan, aggregates run as partial
plus final hash aggregates, and top-k plans as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import work_folder

DateLike = _dt.date | str | None


# ---------------------------------------------------------- lineage


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written in one job as a Parquet table under the session's
    checkpoint folder (shared storage on a cluster) and read back, so later jobs
    and lost executors read stored rows instead of recomputing.
    (``DataFrame.checkpoint`` would compute an unpersisted plan twice: once for
    the action, once to write the files.)
    """
    spark = df.sparkSession
    path = work_folder(spark, "materialized", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- joins


def attach_dimension(
    facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension onto facts by equality.

    Dimensions are stored tables, so Spark knows their size in bytes: it
    broadcasts them below its threshold and plans a shuffle join above it.
    """
    return facts.join(dim, on, how)


# ------------------------------------------------------- deduplication


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order``.

    Planned with a partial ``WindowGroupLimit`` before the shuffle, so a hot
    key is cut down to one row per map partition before it moves.  Null keys
    form one group, as in a pandas ``drop_duplicates``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1).drop("_row")


# ------------------------------------------------------------ filters


def _as_date(value: DateLike) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def check_range(start: DateLike, end: DateLike) -> tuple[_dt.date | None, _dt.date | None]:
    """Parse both bounds; a start later than the end is an error."""
    s, e = _as_date(start), _as_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"start {s} is later than end {e}")
    return s, e


def filter_date_range(
    df: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    col: str = "date",
    lookback_days: int | None = None,
) -> DataFrame:
    """Rows with ``col`` in ``[start, end]``, both inclusive.

    Missing bounds default to the whole span of the table.  With
    ``lookback_days`` a missing start is the end minus that many days, and a
    missing end is the table's last date, taken by a scalar subquery so the
    plan stays lazy.
    """
    s, e = check_range(start, end)
    c = F.col(col)
    end_col = F.lit(e) if e is not None else None
    if s is None and lookback_days is not None:
        if end_col is None:
            end_col = df.select(F.max(col)).scalar()
        return df.where((c >= F.date_sub(end_col, lookback_days)) & (c <= end_col))
    cond = F.lit(True)
    if s is not None:
        cond = cond & (c >= F.lit(s))
    if e is not None:
        cond = cond & (c <= F.lit(e))
    return df.where(cond) if (s is not None or e is not None) else df


def filter_members(df: DataFrame, selections: Mapping[str, Sequence[str] | None] | None) -> DataFrame:
    """AND of IN-lists per column; an empty or missing list means no filter."""
    for col, values in (selections or {}).items():
        if values:
            df = df.where(F.col(col).isin(list(values)))
    return df


def member_lists(
    operators: Sequence[str] | None = None,
    gen_types: Sequence[str] | None = None,
    unit_names: Sequence[str] | None = None,
) -> dict[str, Sequence[str] | None]:
    """The report filters as selections for :func:`filter_members`."""
    return {"operator": operators, "gen_type": gen_types, "unit_name": unit_names}


# -------------------------------------------------------- aggregations


def exact_percentiles(col: str, probs: Sequence[float]) -> Column:
    """Exact, linearly interpolated percentiles as one array-valued aggregate."""
    return F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs]))


def approx_percentiles(col: str, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Sketch-based percentiles: bounded memory per group, rank error 1/accuracy."""
    return F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy)


def iqr_fences(
    df: DataFrame, group: Sequence[str], value: str, k: float = 1.5
) -> DataFrame:
    """Per group: q1, q3 (exact, interpolated) and the inclusive fences."""
    q = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group)
        .agg(exact_percentiles(value, (0.25, 0.75)).alias("_q"))
        .select(*group, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    )
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower", F.col("q1") - F.lit(k) * iqr).withColumn(
        "upper", F.col("q3") + F.lit(k) * iqr
    )


# ------------------------------------------------------- ordering, top-k


def position_by(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in ``order``.

    A global ordering runs in one partition, so this is only applied to small,
    already aggregated results (one row per operator, type or plant).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps its own top k, so only k rows per partition are exchanged.
    """
    return position_by(df.orderBy(*order).limit(k), order, name)


def rank_values(df: DataFrame, col: str, name: str = "position") -> DataFrame:
    """Distinct non-null values of ``col`` numbered from 1 in code-point order."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    return position_by(values, [F.col(col).asc()], name)


# -------------------------------------------------------------- reshaping


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Wide to long: one row per input row and listed column."""
    return df.unpivot(list(ids), list(columns), name, value)


def month_windows(df: DataFrame, start: str, end: str) -> DataFrame:
    """Split each [start, end] date range into calendar months.

    The first month starts on day 1 even when ``start`` is later; the last one
    is clipped to ``end``.  Reversed ranges give no rows.
    """
    months = F.explode(
        F.sequence(F.trunc(F.col(start), "MM"), F.col(end), F.expr("INTERVAL 1 MONTH"))
    )
    return (
        df.where(F.col(start) <= F.col(end))
        .select("*", months.alias("month_start"))
        .withColumn("month_end", F.least(F.last_day("month_start"), F.col(end)))
    )
