"""Tables maintained incrementally with Structured Streaming.

Legs can arrive weeks late and must not be dropped, so no stream uses a watermark. State that grows with
the number of legs is stored in day-partitioned tables; the latest version of each key is stored in RocksDB.
"""
