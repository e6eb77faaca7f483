"""Sources and sinks: declared-schema reads and the versioned report store."""

from nightledger.sources.tables import (
    SourceError,
    Sources,
    read_sources,
    read_table,
    sources_from_frames,
)

__all__ = ["SourceError", "Sources", "read_sources", "read_table", "sources_from_frames"]
