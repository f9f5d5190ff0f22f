"""Text corpus preparation for language models: extract, filter, deduplicate, scan, mix, shard, tokenize and search."""
