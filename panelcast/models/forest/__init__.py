"""Train regression trees and random forests for all fits of an experiment at once.

Training rows are binned to one byte per feature and hash-partitioned into shards of bounded size.
All trees grow together, one level per job: each task builds histograms from its shards, and a
shuffle by tree merges them and selects the splits (Panda et al., "PLANET", VLDB 2009). A final job
of the same kind sums the labels in each leaf. If a single task can hold all of a fit's shards at
once, no merge is needed, so its trees are distributed across tasks and each is fully grown locally.

Labels are never rounded, and no node's sums are derived from another's, so an outlier label
affects only the nodes that contain it.
"""

__all__ = []
