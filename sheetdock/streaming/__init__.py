"""Structured Streaming versions of the load jobs.

Input may be out of order, duplicated or days late. Late rows are never dropped, so no job uses a
watermark. Each micro-batch is merged into warehouse tables with idempotent, order-independent
logic, so replaying a batch after a restart neither loses nor duplicates data.
"""
