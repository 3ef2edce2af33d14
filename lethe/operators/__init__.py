"""DataFrame-level operators: retention selection, the masking projection, masker
previews, and output layout (provenance, scan order, file count)."""
