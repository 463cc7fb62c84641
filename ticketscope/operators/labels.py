"""Free-text partner labels: ordered keyword rules and the label map.

The rules are a small ordered parameter list.  They are folded into one
`CASE WHEN contains(...)` expression, evaluated once per *distinct* label, so
the rule work never grows with the number of tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.sources.readers import LabelRule


def first_rule_match(label: Column, rules: Sequence[LabelRule], value: str = "canonical_name") -> Column:
    """Value of the lowest-ordered rule whose keyword occurs in `label`, else null."""
    expr = None
    for rule in sorted(rules, key=lambda r: r.rule_order):
        out = F.lit(getattr(rule, value))
        hit = label.contains(F.lit(rule.keyword))
        expr = F.when(hit, out) if expr is None else expr.when(hit, out)
    if expr is None:
        return F.lit(None).cast("string")
    return expr


def distinct_labels(staged_tickets: DataFrame) -> DataFrame:
    """Distinct non-null normalised labels (the empty label counts)."""
    return staged_tickets.select("partner_label").where(F.col("partner_label").isNotNull()).distinct()


def normalise_labels(
    staged_tickets: DataFrame, staged_partners: DataFrame, rules: Sequence[LabelRule]
) -> DataFrame:
    """Label map: one row per distinct label per partner with the canonical name.

    A label no rule matches is unrecognised (null canonical name, one row).  A
    canonical name no partner carries keeps one row with a null partner_id; two
    partners sharing the name give the label two rows.
    """
    mapped = distinct_labels(staged_tickets).select(
        "partner_label", first_rule_match(F.col("partner_label"), rules).alias("canonical_partner_name")
    )
    partners = staged_partners.select(F.col("partner_name").alias("__pname"), "partner_id")
    return mapped.join(partners, F.col("canonical_partner_name") == F.col("__pname"), "left").select(
        "partner_label",
        "canonical_partner_name",
        "partner_id",
        F.col("canonical_partner_name").isNull().alias("is_unrecognised_label"),
    )
