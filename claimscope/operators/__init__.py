"""DataFrame -> DataFrame steps.

cleaning: column selection, null fills, casts, outlier flags, curation and cleaning.
summaries: cost summaries, outlier shares, rankings, salted top-k per group.
quantiles: exact quantiles at any size and sketch-based approximations.
profiling: shape, schema, null counts, numeric summaries, previews.
arrivals: notification parsing, file checks and verdicts, reconciliation, header checks.
providers: latest row per provider id, duplicate ids.
audit: load audits.  merge: keyed upserts.
"""
