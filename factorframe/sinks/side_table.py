"""Rows that a report leaves out, written aside with the reason."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from factorframe.session import scratch_path

log = logging.getLogger(__name__)


def set_aside(rows: DataFrame, label: str, path: str | None = None) -> None:
    """Write ``rows`` as Parquet to ``path``, which must be new.

    Without a path they go to a new folder beside the checkpoints, whose name begins with
    ``label`` and is logged.
    """
    path = path or scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    log.info("%s written to %s", label, path)
