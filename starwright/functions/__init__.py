"""Column expressions shared by the dimension and fact builders."""

from starwright.functions.expressions import (
    date_key,
    date_parts,
    full_name,
    hours_between,
    rental_day,
    rental_day_or_fail,
    wall_clock_micros,
)

__all__ = ["date_key", "date_parts", "full_name", "hours_between", "rental_day", "rental_day_or_fail", "wall_clock_micros"]
