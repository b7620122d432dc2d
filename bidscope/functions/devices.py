"""Device ids and ad-slot tags as column expressions.

A device id is the first of ``imei``, ``mac``, ``idfa``, ``openudid`` and
``androidid`` that is neither '' nor NULL, verbatim (no trimming, case folding
or prefix).  Slot tags label an event by its ad-slot type: ``LC`` plus the
type code with a ``0`` in front of codes below 10 (1 gives LC01, 12 gives LC12,
100 gives LC100, -1 gives LC0-1); the name tag ``LN`` adds the slot type name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.schema import DEVICE_ID_COLUMNS

# Values that identify no device: made only of '0', ':' and '-', or the
# placeholder MAC address that many devices report.
JUNK_ID_PATTERN = r"\A[0:-]+\z"
PLACEHOLDER_MAC = "02:00:00:00:00:00"


def _present(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) != ""


def device_id() -> Column:
    """The first non-empty raw device id, or NULL when the event has none."""
    return F.coalesce(*[F.when(_present(F.col(c)), F.col(c)) for c in DEVICE_ID_COLUMNS])


def device_id_source() -> Column:
    """The name of the column :func:`device_id` came from."""
    expr = None
    for c in DEVICE_ID_COLUMNS:
        expr = F.when(_present(F.col(c)), F.lit(c)) if expr is None else expr.when(_present(F.col(c)), F.lit(c))
    return expr


def _pad(slot_type: Column) -> Column:
    return F.when(slot_type < 10, F.lit("0")).otherwise(F.lit(""))


def slot_type_tag(slot_type: Column | None = None) -> Column:
    """``LC`` + padded slot type code; NULL when the type is NULL."""
    slot_type = F.col("adspacetype") if slot_type is None else slot_type
    return F.concat(F.lit("LC"), _pad(slot_type), slot_type.cast("string"))


def slot_name_tag(slot_type: Column | None = None, name: Column | None = None) -> Column:
    """``LN`` + padded slot type code + slot type name; NULL when either is NULL."""
    slot_type = F.col("adspacetype") if slot_type is None else slot_type
    name = F.col("adspacetypename") if name is None else name
    return F.concat(F.lit("LN"), _pad(slot_type), slot_type.cast("string"), name)


def identity_nodes() -> Column:
    """The distinct usable ids of an event as ``kind:value`` strings (junk values left out)."""
    ids = []
    for c in DEVICE_ID_COLUMNS:
        v = F.col(c)
        usable = _present(v) & ~v.rlike(JUNK_ID_PATTERN) & (v != PLACEHOLDER_MAC)
        ids.append(F.when(usable, F.concat(F.lit(c + ":"), v)))
    return F.array_distinct(F.filter(F.array(*ids), lambda x: x.isNotNull()))
