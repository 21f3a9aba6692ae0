"""Column helpers for URLs, landing locations and audit stamps."""

from strata.functions import audit


def test_audit_stamps(spark):
    row = spark.range(1).select(audit.loaded_by("loader").alias("u"), audit.loaded_at("2026-06-01 00:00:00").alias("t"),
                                audit.loaded_by().alias("me"), audit.loaded_at().alias("now")).first()
    assert row["u"] == "loader" and str(row["t"]) == "2026-06-01 00:00:00"
    assert row["me"] and row["now"] is not None
