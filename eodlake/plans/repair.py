"""Repair pipeline: dirty silver snapshots to mended ones and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.operators.repair import repair_status
from eodlake.session import checkpoint_root
from eodlake.sources.silver import write_snapshots


def repair_snapshots(silver: DataFrame, mended_root: str, quarantine_root: str) -> DataFrame:
    """Write the rows worth keeping as mended snapshots and all others, with their status, to a quarantine.

    Both folders hold one snapshot per ``load_date``, and only the snapshots written are replaced; the
    given ones stay as they are. The mended rows pass the validation gate. Returns every row with
    its ``status`` (see ``repair_status``), judged once and kept in the shared checkpoint folder.
    """
    checkpoint_root(silver.sparkSession)
    judged = repair_status(silver).checkpoint()
    write_snapshots(judged.where("status = 'kept'").drop("status"), mended_root)
    write_snapshots(judged.where("status != 'kept'"), quarantine_root)
    return judged.select("load_date", *(F.col(name) for name in judged.columns if name != "load_date"))
