"""Sources: the raw CRM and ERP extracts."""

from starmart.sources.extracts import (
    bind_by_position,
    extract_path,
    read_extract,
    read_extracts,
    write_csv_extract,
)

__all__ = ["bind_by_position", "extract_path", "read_extract", "read_extracts", "write_csv_extract"]
