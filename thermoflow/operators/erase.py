"""Finding every row that names one of a list of devices."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .history import DEVICE_COL
from ..sources.files import partition_value
from ..sources.history import csv_record


def line_names(line: Column, devices: list[str]) -> Column:
    """True when a telemetry line's device is in `devices`, as exact text.

    Quotes are minded; in a line without any comma, tabs separate the fields.
    """
    device = F.when(line.contains(","), csv_record(line)[DEVICE_COL]).otherwise(csv_record(line, sep="\t")[DEVICE_COL])
    return F.coalesce(device.isin(devices), F.lit(False))


def is_listed(value: Column, devices: list[str]) -> Column:
    return F.coalesce(value.isin(devices), F.lit(False))


def path_names(path: Column, devices: list[str]) -> Column:
    """True when a folder of `path` is called by a device in `devices`, with or without 'device=' before it."""
    parts = F.split(path, "/")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    return F.coalesce(F.exists(folders, lambda f: f.isin(devices) | partition_value(f, "device").isin(devices)), F.lit(False))
