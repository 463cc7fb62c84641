"""The support model: staged tables, label map, resolved tickets and marts.

`SupportModel` wires the pure transformations together over one snapshot of
the source tables.  Every property builds a lazy DataFrame (nothing runs until
an action), and each is built once per model object so that a plan shared by
several outputs is described once.

`build_support_model` is the batch job: it writes the eleven tables, each
replacing its previous contents, and reads the resolved tickets back from their
written copy so the three marts do not recompute the resolution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.operators import labels as lab
from ticketscope.operators import staging as stg
from ticketscope.operators.resolution import RESOLVED_COLUMNS, Resolver, name_counts
from ticketscope.plans import marts
from ticketscope.sources.readers import LabelRule, Sources
from ticketscope.sources.writers import new_table_dir, new_work_dir, point_tables, write_and_reload

FAITHFUL = "faithful"
ONE_PER_TICKET = "one_per_ticket"


class SupportModel:
    """Lazily built support model over one snapshot of the source tables."""

    def __init__(
        self,
        sources: Sources,
        label_rules: Sequence[LabelRule] | None = None,
        staff_domains: Sequence[str] | None = None,
        mode: str = FAITHFUL,
        store_resolved: bool = False,
        stored_columns: Sequence[str] = RESOLVED_COLUMNS,
    ) -> None:
        """`store_resolved` writes each resolution once to the work folder and
        reads it back, for jobs that use the resolved tickets more than once.  They name the `stored_columns`
        they read, as subjects and names make up most of a ticket."""
        if mode not in (FAITHFUL, ONE_PER_TICKET):
            raise ValueError(f"unknown resolution mode {mode!r}")
        self.sources = sources
        self.spark = sources.spark
        self._rules = label_rules
        self._domains = staff_domains
        self.mode = mode
        self.store_resolved = store_resolved
        self.stored_columns = list(stored_columns)

    def _store(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` under the shared work folder and return it read back."""
        return write_and_reload(df, new_work_dir(self.spark, label))

    # ---- parameters ---------------------------------------------------------

    @cached_property
    def label_rules(self) -> list[LabelRule]:
        return list(self._rules) if self._rules is not None else self.sources.label_rules

    @cached_property
    def staff_domains(self) -> list[str]:
        return list(self._domains) if self._domains is not None else self.sources.staff_domains

    # ---- staging -------------------------------------------------------------

    @cached_property
    def tickets_versions(self) -> DataFrame:
        """Staged tickets that still carry updated_at (for latest-version picks)."""
        return stg.stage_tickets(self.sources.tickets, keep_updated_at=True)

    @cached_property
    def tickets(self) -> DataFrame:
        return stg.stage_tickets(self.sources.tickets)

    @cached_property
    def investors(self) -> DataFrame:
        return stg.stage_investors(self.sources.investors)

    @cached_property
    def entities(self) -> DataFrame:
        return stg.stage_entities(self.sources.entities)

    @cached_property
    def managers(self) -> DataFrame:
        return stg.stage_managers(self.sources.managers)

    @cached_property
    def partners(self) -> DataFrame:
        return stg.stage_partners(self.sources.partners)

    @cached_property
    def closes(self) -> DataFrame:
        return stg.stage_closes(self.sources.closes)

    # ---- intermediate --------------------------------------------------------

    @cached_property
    def label_map(self) -> DataFrame:
        """Stored once: it is small (one row per distinct label) and read by the
        staff and name matches, the label reports and the label model."""
        return self._store(lab.normalise_labels(self.tickets, self.partners, self.label_rules), "label-map")

    @cached_property
    def name_counts(self) -> DataFrame:
        return name_counts(self.investors)

    @cached_property
    def resolver(self) -> Resolver:
        return Resolver(
            self.tickets_versions,
            self.investors,
            self.entities,
            self.managers,
            lambda: self.label_map,
            self.staff_domains,
            store=self._store,
        )

    @cached_property
    def resolved_faithful(self) -> DataFrame:
        df = self.resolver.resolve_faithful()
        return self._store(df.select(*self.stored_columns), "resolved") if self.store_resolved else df

    @cached_property
    def resolved_one_per_ticket(self) -> DataFrame:
        df = self.resolver.resolve_one_per_ticket()
        return self._store(df.select(*self.stored_columns), "resolved-one") if self.store_resolved else df

    @property
    def resolved(self) -> DataFrame:
        """Resolved tickets in the model's mode."""
        return self.resolved_faithful if self.mode == FAITHFUL else self.resolved_one_per_ticket

    # ---- marts ---------------------------------------------------------------

    @cached_property
    def investor_metrics(self) -> DataFrame:
        return marts.investor_ticket_metrics(self.resolved)

    @cached_property
    def investor_summary(self) -> DataFrame:
        return marts.investor_summary(
            self.investors, self.entities, self.partners, self.managers, self.investor_metrics
        )

    @cached_property
    def monthly_tickets(self) -> DataFrame:
        return marts.monthly_tickets(self.resolved)

    @cached_property
    def monthly_closes(self) -> DataFrame:
        return marts.monthly_closes(self.closes)

    @cached_property
    def spine(self) -> DataFrame:
        """Month x partner cells, stored once: the table is small (months times
        partners) and both the pressure mean and the marts read it, so storing
        it keeps the ticket resolution from running twice."""
        return self._store(marts.month_partner_spine(self.monthly_tickets, self.monthly_closes), "spine")

    @cached_property
    def pressure_flag(self) -> DataFrame:
        return marts.pressure_flag(self.spine)

    @cached_property
    def volume_vs_closes(self) -> DataFrame:
        return marts.volume_vs_closes(self.spine, self.partners)

    @cached_property
    def volume_cells(self) -> DataFrame:
        """volume_vs_closes without the final sort, for further aggregation."""
        return marts.volume_vs_closes(self.spine, self.partners, ordered=False)

    @cached_property
    def tags(self) -> DataFrame:
        return marts.explode_tags(self.resolved, self.investors, self.partners, self.managers)

    def with_resolved(self, resolved: DataFrame) -> "SupportModel":
        """A copy whose marts are built from an already materialised resolution."""
        other = SupportModel(self.sources, self._rules, self._domains, self.mode, self.store_resolved, self.stored_columns)
        for name in ("label_rules", "staff_domains", "tickets", "tickets_versions", "investors",
                     "entities", "managers", "partners", "closes", "label_map"):
            other.__dict__[name] = getattr(self, name)
        other.__dict__["resolved_faithful" if self.mode == FAITHFUL else "resolved_one_per_ticket"] = resolved
        return other


MODEL_TABLES = (
    "stg_tickets",
    "stg_investors",
    "stg_entities",
    "stg_managers",
    "stg_partners",
    "stg_closes",
    "int_label_map",
    "int_resolved_tickets",
    "mart_investor_summary",
    "mart_volume_vs_closes",
    "mart_tags",
)
# Log of the exports that `refresh_support_model` has applied since the last rebuild.
APPLIED_EXPORTS = "support_model_exports"


def build_support_model(
    sources: Sources,
    output_dir: str | None = None,
    label_rules: Sequence[LabelRule] | None = None,
    staff_domains: Sequence[str] | None = None,
    mode: str = FAITHFUL,
) -> DataFrame:
    """Rebuild the eleven tables of MODEL_TABLES; return (table_name, row_count).

    The catalog tables are moved to their new contents together, once the files of all are written, so a
    stop or a failure midway leaves the earlier ones in place, and a rerun gives the same eleven tables.  The
    files go to folders named for the tables in `output_dir`, a new folder for each rebuild (by default in
    the current database).
    The marts read the stored resolution instead of computing it again.
    """
    spark = sources.spark
    model = SupportModel(sources, label_rules, staff_domains, mode)
    output_dir = (output_dir or new_table_dir(spark, "support-model")).rstrip("/")

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_and_reload(df, f"{output_dir}/{name}")

    staged = {
        "stg_tickets": model.tickets,
        "stg_investors": model.investors,
        "stg_entities": model.entities,
        "stg_managers": model.managers,
        "stg_partners": model.partners,
        "stg_closes": model.closes,
        "int_label_map": model.label_map,
        "int_resolved_tickets": model.resolved,
    }
    written = {name: write(name, df) for name, df in staged.items()}
    stored = model.with_resolved(written["int_resolved_tickets"])
    written["mart_investor_summary"] = write("mart_investor_summary", stored.investor_summary)
    written["mart_volume_vs_closes"] = write("mart_volume_vs_closes", stored.volume_vs_closes)
    written["mart_tags"] = write("mart_tags", stored.tags)
    write(APPLIED_EXPORTS, spark.createDataFrame([], "export string, table_name string, row_count long, added long, removed long"))
    point_tables(spark, {name: f"{output_dir}/{name}" for name in (*MODEL_TABLES, APPLIED_EXPORTS)})

    counts = None
    for name in MODEL_TABLES:
        one = written[name].agg(F.count(F.lit(1)).alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
