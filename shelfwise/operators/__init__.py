"""DataFrame -> DataFrame operators: volume flattening and first-arrival
dedup, catalogue questions and their labelled variants, display figures,
catalogue statistics, maintenance (merge, compare, history), hot-key-safe
ordered scans, keyword statistics, connected components, keyword matching,
category learning and global numbering."""
