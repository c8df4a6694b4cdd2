"""Streaming jobs and the stateful stream operators they are built from: running totals
and word counts, archives with quarantine, relays, awaits, device bridging, count-batch
staging and generation publishing, and the scheduled drain-and-snapshot run."""
