"""Complete jobs over a directory of Parquet tables, one function per job.

Every job takes ``(spark, tables_dir)`` (plus optional parameters) and returns a
DataFrame without collecting it. Jobs that publish tables or run streams write
under a fresh folder below the session's checkpoint root unless given ``work_dir``.

- ``parsing``: parse, validate, extract and route change lines;
- ``apply``: batch apply of the change log, both modes, and its bookkeeping;
- ``notify``: notification handling and the notification-driven streaming apply;
- ``observe``: staging listings, newest files, latency, late changes, distinct keys;
- ``catalog``: namespace and table set-up, seed rows, scans and lookups;
- ``capture``: backfill, snapshot diff, change-log staging and reconciliation;
- ``history``: file-by-file application, table versions, time travel and pruning;
- ``reports``: unapplied files, tombstones to drop and fields that the target does not take.
"""
