"""Writers: month-partitioned stored tables and dated CSV reports."""
