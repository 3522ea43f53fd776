"""Structured Streaming jobs, mirroring the package layout of `tallymill.plans`.

Each result is a `StreamingView`: `consume` processes the available input and stops, and `read`
returns the current rows at any time, even from another process. State never expires and late rows
are never dropped, so results do not depend on micro-batch boundaries.
"""
