"""Structured Streaming jobs that match the batch results regardless of late or duplicate data.

Rows can arrive weeks late and must still be processed, so no job sets a watermark. State is kept on disk instead,
either in RocksDB or in Parquet tables next to the job's checkpoint.
"""
