"""Structured Streaming implementations of the loads.

Payments can arrive years late and must never be dropped, so no watermarks are used. Job state
therefore grows with the data and is kept in warehouse tables rather than in the state store. Spark
replays the last micro-batch after a crash, so every job is idempotent: reprocessing a fully or
partially applied batch produces the same tables as applying it once.
"""
