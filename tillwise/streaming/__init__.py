"""Streaming jobs that incrementally update stored tables from order lines, runs and sales.

Rows can arrive weeks late and must still be included, so no job sets a watermark. State has one
entry per result key or per order, and is stored in RocksDB rather than on the JVM heap.
"""
