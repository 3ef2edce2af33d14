"""lethe: retention-driven anonymization of data-lake tables on Apache Spark.

Given a table, its personal-data columns, an entry-date column and a retention delay,
lethe replaces the personal values of every row whose retention period has run out with
random values of the same type, leaves everything else untouched, replaces the data
through a staged and counted swap, and records each run in an audit table.
"""

from lethe.policy import ColumnRule, EntryDate, MaskerSpec, Policy, PolicyError, make_policy

__all__ = ["ColumnRule", "EntryDate", "MaskerSpec", "Policy", "PolicyError", "make_policy"]
