"""Lines of therapy from patient drug records, as Spark DataFrame jobs.

The package turns pharmacy fills, administered-drug claims and free-text
medication orders into drug exposures, unbroken treatment episodes, regimens
(periods with a constant set of active drugs), numbered lines of therapy and
treatment settings, and applies analyst merge rules to line tables.

Every stage is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so a run can start at any stage and the work stays on the
cluster.
"""

__all__ = ["columns", "settings", "jobs"]
