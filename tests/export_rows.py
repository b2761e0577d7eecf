"""Builders of small export tables for tests.

The events built here are made up for the tests; they only mimic the export's shape.
"""

from __future__ import annotations

import os

from clickpath.sources.export import EXPORT_SCHEMA

BASE_SECONDS = 1_604_188_800  # 2020-11-01 00:00:00 UTC


def event(
    t: float,
    name: str,
    user: str | None = "u1",
    session: int | None = 1,
    day: str = "20201101",
    device: str | None = "desktop",
    source: str | None = None,
    medium: str | None = None,
    campaign: str | None = None,
    revenue: float | None = None,
    transaction: str | None = None,
    params: list | None = None,
    os_name: str | None = "Linux",
    country: str | None = "Spain",
):
    """One export row; `t` is seconds after 2020-11-01 00:00:00 UTC."""
    if params is None:
        params = [("page_location", ("https://shop.example.com/x", None, None, None))]
        if session is not None:
            params.append(("ga_session_id", (None, int(session), None, None)))
    device_struct = None if device is None and os_name is None else (device, os_name, "Chrome")
    traffic = None if source is None and medium is None and campaign is None else (source, medium, campaign)
    ecommerce = None if revenue is None and transaction is None else (revenue, transaction, None)
    return (
        day,
        int(round((BASE_SECONDS + t) * 1_000_000)),
        name,
        params,
        user,
        "WEB",
        device_struct,
        None if country is None else (country, "Town"),
        traffic,
        ecommerce,
    )


def write_export(spark, rows, folder: str, partitions: int = 1) -> str:
    """Write rows as the folder's ga_events table and return the folder."""
    os.makedirs(folder, exist_ok=True)
    frame = spark.createDataFrame(rows, EXPORT_SCHEMA)
    frame.repartition(partitions).write.mode("errorifexists").parquet(f"{folder}/ga_events.parquet")
    return folder
