"""Reading the raw exports and seeds, and storing tables per target."""

from clinilake.sources.tables import ClinicSources, read_export, seed_csv_load
from clinilake.sources.warehouse import (
    RunLog,
    Warehouse,
    default_root,
    load_row_counts,
    materialize_table,
    materialize_view,
    raw_land,
    source_scan,
)

__all__ = [
    "ClinicSources",
    "RunLog",
    "Warehouse",
    "default_root",
    "load_row_counts",
    "materialize_table",
    "materialize_view",
    "raw_land",
    "read_export",
    "seed_csv_load",
    "source_scan",
]
