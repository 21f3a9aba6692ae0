"""Lineage stamps: who loaded a row and when."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loaded_by(user: str | None = None) -> Column:
    """The loading user: the session's current user unless a fixed name is given."""
    return F.lit(user) if user is not None else F.current_user()


def loaded_at(when: str | None = None) -> Column:
    """The load time: the query's current timestamp unless a fixed ISO time is given."""
    return F.lit(when).cast("timestamp") if when is not None else F.current_timestamp()
