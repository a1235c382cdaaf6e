"""Sources and sinks: landing tables, file listings, workbooks, typed records, writers."""

from routewise.sources.landing import Landing

__all__ = ["Landing"]
