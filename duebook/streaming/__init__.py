"""Streaming queries that update output tables as lines, reconciliations and changes arrive.

Late postings must never be dropped, so no query here uses a watermark: results are independent of
arrival order and micro-batch boundaries. State therefore grows with the ledger data and is kept on
disk in Spark's RocksDB state store. The output tables serve only as sinks.
"""
