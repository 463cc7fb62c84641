"""Column-expression helpers (text normalisation, zone-free time arithmetic)."""

from ticketscope.functions.text import (
    SPACE_SEPARATORS,
    email_domain,
    is_staff_email,
    norm,
    space_trim,
    split_literal,
    tag_list,
)
from ticketscope.functions.time import (
    date_lit,
    days_between,
    hour_boundaries,
    iso_weekday,
    month_start,
    next_month_start,
)

__all__ = [
    "SPACE_SEPARATORS",
    "date_lit",
    "days_between",
    "email_domain",
    "hour_boundaries",
    "is_staff_email",
    "iso_weekday",
    "month_start",
    "next_month_start",
    "norm",
    "space_trim",
    "split_literal",
    "tag_list",
]
