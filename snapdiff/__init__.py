"""Change capture and enrichment for JSON document feeds, as Spark DataFrame jobs.

Suppliers send whole or partial JSON-lines dumps, lists of ids to delete and job
manifests naming those files.  The package turns them into deduplicated feeds of
new, updated, deleted and re-enriched records, keeps each source's current state
and a cross-source deletion ledger, and attaches taxonomy summaries to the
``identifications`` of every record.  All work is expressed with DataFrame
operators so it runs unchanged from one laptop core to a large cluster.
"""

__version__ = "0.1.0"
