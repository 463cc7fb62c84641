"""DuckDB SQL statements of what the jobs compute, as tests of them.

`base.sql` stages the source tables as common table expressions, and each `<job>.sql` holds that job's
final SELECT.  Some statements read tables of the support model (`MODEL_VIEWS`) beside the source
tables: they state a report over the model, not the model itself.
"""

from __future__ import annotations

import re
from importlib import resources

# Views that a statement may read, and the job whose result each one holds.
MODEL_VIEWS = {
    "label_map": "normalise_labels",
    "resolved": "resolve_requesters",
    "resolved_one": "resolve_requesters_one_per_ticket",
    "investor_metrics": "investor_ticket_metrics",
    "investor_summary": "investor_summary",
    "spine": "month_partner_spine",
    "volume": "volume_vs_closes",
    "tags": "explode_tags",
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def model_views(name: str) -> list[str]:
    """The MODEL_VIEWS that job `name`'s statement reads."""
    return [v for v in MODEL_VIEWS if re.search(rf"\b(FROM|JOIN)\s+{v}\b", _read(f"{name}.sql"))]
