"""Streaming jobs.

Each job is a short chain of Structured Streaming queries (see `steps`). The first validates new
data and reduces it to narrow rows, and the others maintain keyed state in Spark's state store.

Posts can arrive months late or be edited, and must not be dropped in either case. The jobs
therefore use no watermarks, and every batch is idempotent.
"""
