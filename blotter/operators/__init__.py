"""DataFrame -> DataFrame building blocks shared by batch and streaming jobs."""

from blotter.operators import (
    audits,
    codes,
    counts,
    decode,
    envelope,
    lateness,
    serving,
    validate,
)

__all__ = [
    "audits", "codes", "counts", "decode", "envelope", "lateness", "serving", "validate",
]
