"""Reusable building blocks: refund totals, page-view summaries per visit,
skew-safe ordering within a key, gap-based sessionization and Markov removal
effects."""
