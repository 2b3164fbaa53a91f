"""The roster history of a target, kept as a log of versions.

A snapshot appends the versions that it closes and opens, so what it writes follows the number
of changed providers, not the length of the history. A closed version replaces the open one
that was appended before it; the view ``provider_roster`` shows each version once. From time to
time the log is written anew from what the view shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.operators import history
from clinilake.sources.warehouse import Warehouse, materialize_view

# Appended parts after which the log is written anew.
MOST_PARTS = 64

CURRENT = """
    SELECT {columns} FROM {log} WHERE dbt_valid_to IS NOT NULL
    UNION ALL
    SELECT {columns} FROM {log} o WHERE dbt_valid_to IS NULL AND NOT EXISTS (
        SELECT 1 FROM {log} c
        WHERE c.dbt_valid_to IS NOT NULL AND c.provider_id = o.provider_id AND c.dbt_scd_id = o.dbt_scd_id)"""


class RosterLog:
    """Reads and extends the roster history of a warehouse's target."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.wh = warehouse

    def exists(self) -> bool:
        return self.wh.exists("snapshots", "provider_roster")

    def read(self) -> DataFrame:
        """Every version once, as the last snapshot left it."""
        return self.wh.read("snapshots", "provider_roster")

    def open_versions(self) -> DataFrame:
        """The versions without an end, all that a snapshot compares with the roster; closed ones are read only for their ids."""
        log = self.wh.read("snapshots", "roster_log")
        ended = log.where(F.col("dbt_valid_to").isNotNull()).select(history.KEY, "dbt_scd_id")
        return log.where(F.col("dbt_valid_to").isNull()).join(ended, [history.KEY, "dbt_scd_id"], "left_anti").select(*history.HISTORY_COLUMNS)

    def start(self, source_clean: DataFrame) -> DataFrame:
        """Replace the history by a first snapshot of the roster."""
        self.wh.write(history.scd2_initial(source_clean), "snapshots", "roster_log")
        statement = CURRENT.format(columns=", ".join(history.HISTORY_COLUMNS), log=self.wh.view_name("snapshots", "roster_log"))
        materialize_view(statement, self.wh, "provider_roster", "snapshots")
        return self.read()

    def extend(self, versions: DataFrame) -> DataFrame:
        """Append closed and opened versions."""
        if self.wh.parts("snapshots", "roster_log") >= MOST_PARTS:
            self.wh.write(self.read(), "snapshots", "roster_log")
        self.wh.append(versions, "snapshots", "roster_log")
        return self.read()

    def merge(self, source_clean: DataFrame) -> DataFrame:
        """Append the next snapshot of the roster; nothing is appended twice."""
        return self.extend(history.scd2_changes(self.open_versions(), source_clean))
