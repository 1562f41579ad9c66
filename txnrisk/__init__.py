"""Spark-native fraud screening for supply-chain finance and payment transactions.

The package maps raw payment and order layouts onto one canonical transaction
table, derives history, graph and duplicate-financing features, fits and applies
the classifier and anomaly scorers, fuses scores into explained risk bands, and
keeps append-only audit tables.  Every operator is a ``DataFrame -> DataFrame``
function so that Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
