"""Writers: date partitions, dimension versions, reports and batched exports."""

from castlake.sinks.files import (append_rows, read_latest_version, write_days, write_reports,
                                  write_version)

__all__ = ["append_rows", "read_latest_version", "write_days", "write_reports", "write_version"]
