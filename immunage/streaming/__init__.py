"""Streaming intake of cells and surveillance reports."""

#: Bytes of landed files that one micro-batch takes at most.
BATCH_BYTES = 4_000_000_000


def batch_limit(files: int | None) -> dict[str, str]:
    """Options of a file stream: so many files for each micro-batch, or by default ``BATCH_BYTES``."""
    return {"maxFilesPerTrigger": str(files)} if files else {"maxBytesPerTrigger": str(BATCH_BYTES)}
