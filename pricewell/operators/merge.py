"""Keyed merges with opposite precedence.

``insert_if_absent`` keeps the stored row on a key conflict; ``upsert`` lets
the incoming row win.  Both pick one source row per key first, by an explicit
order, with a hash aggregate over ``min``/``max`` of a struct: it combines map
side before the shuffle, so one hot key never gathers its rows in one task,
and the value columns break ties deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.schema import KEY, VALUES


def pick_per_key(
    df: DataFrame,
    order: list[str],
    keep: list[str],
    key: list[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per key: the first (or last) by ``order``, carrying ``keep`` columns."""
    key = key or KEY
    st = F.struct(*[F.col(c) for c in order + [k for k in keep if k not in order]])
    picked = (F.max if last else F.min)(st).alias("_pick")
    return df.groupBy(*key).agg(picked).select(*key, *[F.col(f"_pick.{c}").alias(c) for c in keep])


def new_keys(source: DataFrame, target: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Source rows whose key is absent from the target."""
    key = key or KEY
    return source.join(target.select(*key), key, "left_anti")


def insert_if_absent(target: DataFrame, source: DataFrame, order: list[str]) -> DataFrame:
    """The target after inserting the first source row of each key it lacks; stored rows never change."""
    first = pick_per_key(source, order, VALUES)
    return target.unionByName(new_keys(first, target))


def upsert(target: DataFrame, source: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The target after an upsert: the last source row of each key replaces all five values.

    Nothing is deleted: target keys absent from the source stay as they are.
    Without ``order`` the source must already hold one row per key.
    """
    src = pick_per_key(source, order, VALUES, last=True) if order else source.select(*KEY, *VALUES)
    return target.select(*KEY, *VALUES).join(src.select(*KEY), KEY, "left_anti").unionByName(src)
