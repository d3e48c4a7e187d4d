"""Helpers for inspecting the state of a data lake."""

from pathlib import Path

from tests.support.events import values
from tokentide.audits.reconcile import reconcile_layers
from tokentide.sources.lake import Lake


def data_files(folder: str | Path) -> list[Path]:
    """List Parquet files recursively. Every write generates new file names, so an unchanged list means no writes."""
    return sorted(Path(folder).rglob("*.parquet"))


def is_reconciled(lake: Lake) -> bool:
    """Return whether all layers reconcile for every date."""
    return all(values(reconcile_layers(lake), "balanced"))
