"""Clean, load and audit dirty tabular feeds with PySpark."""

from tidyload.operators.cleaner import CleaningSpec, ColumnSpec, clean, repair

__all__ = ["CleaningSpec", "ColumnSpec", "clean", "repair"]
