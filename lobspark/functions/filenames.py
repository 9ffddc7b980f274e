"""Day id and regime from a day-file name.

Day files are named ``sim_day_<day_id>_<REGIME>.parquet``; older files omit the
regime (``sim_day_<day_id>.parquet``) and are labelled ``LEGACY``.  The name is split
on ``_`` after dropping the ``.parquet`` suffix: the third token read as an integer is
the day id (null when it is not one) and the fourth token is the regime.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day ids from this value on are out-of-distribution days held out of training.
OOD_START_DAY = 20000

# Target share of days per regime, in percent.
REGIME_TARGET_PCT = {"STANDARD": 60.0, "VOLATILE": 20.0, "MOMENTUM": 20.0}

# Accepted share bands per regime, in percent, inclusive.
REGIME_BANDS = {"STANDARD": (55.0, 65.0), "VOLATILE": (15.0, 25.0), "MOMENTUM": (15.0, 25.0)}


def _tokens(name: Column) -> Column:
    return F.split(F.regexp_replace(name, r"\.parquet$", ""), "_")


def day_id_from_name(name: str | Column) -> Column:
    n = F.col(name) if isinstance(name, str) else name
    tok = F.get(_tokens(n), 2)
    return F.when(tok.rlike(r"^[+-]?\d+$"), tok.try_cast("bigint"))


def regime_from_name(name: str | Column) -> Column:
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.get(_tokens(n), 3), F.lit("LEGACY"))


def is_ood(day_id: Column, start: int = OOD_START_DAY) -> Column:
    return F.coalesce(day_id >= F.lit(start), F.lit(False))


def day_file_name(day_id: Column, regime: Column) -> Column:
    """Expected output name of a day: ``sim_day_<id>_<regime>.parquet``, or
    ``sim_day_<id>.parquet`` when the regime is null."""
    return F.when(regime.isNull(), F.concat(F.lit("sim_day_"), day_id.cast("string"), F.lit(".parquet"))) \
        .otherwise(F.concat(F.lit("sim_day_"), day_id.cast("string"), F.lit("_"), regime, F.lit(".parquet")))
