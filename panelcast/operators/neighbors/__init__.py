"""A k-nearest-neighbor join that uses spatial partitioning to prune distant examples.

Examples are partitioned into cells around k-means centroids, and oversized cells are subdivided.
Each query first searches its own cell, which gives an upper bound on the distance to its true
neighbors. It then searches only the other cells whose boundary lies within that radius, and a final
shuffle merges the candidates (Lu, Shen, Chen and Ooi, VLDB 2012). Within a cell, a query is
compared only with the small leaves whose bounding boxes lie within that radius.
"""

__all__ = []
