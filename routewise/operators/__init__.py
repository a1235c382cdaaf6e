"""Relational operators the reports are built from (joins, fill-down, keyed picks)."""

from routewise.operators.fill import fill_down
from routewise.operators.firsts import first_non_null, greatest_per_key
from routewise.operators.joins import key_condition, left_join_keep_left

__all__ = ["fill_down", "first_non_null", "greatest_per_key", "key_condition", "left_join_keep_left"]
