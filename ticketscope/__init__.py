"""ticketscope: support-ticket analytics on Spark.

Links helpdesk tickets to an investment platform's investors, relationship
managers, partners and fund closes, and builds the analyst tables that answer
"who raises the most tickets?" and "when will the support team be under
pressure?".  Every job is a composition of DataFrame transformations; see the
README for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
