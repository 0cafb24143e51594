"""Trade record processing on Spark.

Raw trade files land as text (bronze), are validated and typed (silver) and are
aggregated into cash P&L and position tables (gold). Around that batch sit a run
ledger, reconciliation of the layers and incremental processing of new files.
Every step is a DataFrame transformation, so Catalyst plans the work and the
cluster runs it.
"""

__version__ = "0.1.0"
