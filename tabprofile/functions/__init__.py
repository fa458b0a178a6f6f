"""Column-expression helpers shared by the operators."""

from tabprofile.functions.rounding import round2, share, share_text
from tabprofile.functions.missing import is_missing, nan_to_null_column, is_floating

__all__ = ["round2", "share", "share_text", "is_missing", "nan_to_null_column", "is_floating"]
