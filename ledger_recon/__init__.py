"""ledger_recon: reconcile goods dispatched against goods received or invoiced, on Spark.

Feeds are cleaned and merged into one signed, fingerprinted ledger; variance
reports, goods-in-transit flags, period summaries, severity tiers and
rankings are computed from it, and stored runs are versioned so analysts can
query the latest state or any date range.
"""

__version__ = "0.1.0"
