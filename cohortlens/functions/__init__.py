"""Row-level expressions: derived features, bins, grades and deterministic random sampling."""
