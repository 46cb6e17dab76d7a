"""ledgerflow: Spark jobs that load treasury tax extracts and student feeds.

The library turns delivered text extracts (tax receipts, manual tax vouchers,
enterprise and account listings) into cleaned, schema-bound catalog tables,
streams student messages from a topic into a relational table, and runs the
reports a treasury data team builds on top of them. Everything is expressed
with DataFrame and Structured Streaming operators so that Catalyst plans the
work and it scales with the cluster.
"""

__version__ = "0.1.0"
