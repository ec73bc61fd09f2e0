"""Readers of the bookkeeping extracts and writers of the model tables."""

from ledgerlake.sources.extracts import (
    ACCOUNTS,
    JOURNALS,
    LAYOUTS,
    LEDGER_LINES,
    PARTIES,
    PARTY_LINES,
    Extracts,
    Layout,
    extract_path,
    load_counts,
    read_extract,
    scan_lines,
)

__all__ = [
    "ACCOUNTS",
    "JOURNALS",
    "LAYOUTS",
    "LEDGER_LINES",
    "PARTIES",
    "PARTY_LINES",
    "Extracts",
    "Layout",
    "extract_path",
    "load_counts",
    "read_extract",
    "scan_lines",
]
