"""Audience selection and campaign delivery as Spark DataFrame operators.

The package turns renter activity, profiles and suppressions into a daily SMS
audience, narrows it with model scores, validates its size against recent runs,
sends it in retried, resumable batches through a client the caller supplies,
and keeps the ledger, outcomes, run history, metrics and alerts as ordinary
Spark tables.

Layout:

- ``sources``: table loading with declared schemas, snapshots, the sent
  ledger store, legacy JSON sent logs, the activity and score stores.
- ``functions``: column expressions (dates, keys, status codes, messages).
- ``operators``: DataFrame-to-DataFrame steps, usable with ``df.transform``.
- ``plans``: the jobs that cause side effects (delivery, the daily run).
- ``streaming``: Structured Streaming versions of the running counters.
- ``jobs``: ready-made queries of ``(spark, root)`` over a folder of tables.
"""

__version__ = "0.1.0"
