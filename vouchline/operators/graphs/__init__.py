"""Graph algorithms implemented as iterative joins and aggregations.

Edges are DataFrames with non-null ``src`` and ``dst`` columns of any orderable type. No algorithm has a depth
limit or collects a node's neighbours in one place: high-degree nodes are reduced by partial aggregation and
joined with ``salted_lookup_join``. Iterations are checkpointed to the shared scratch directory, so losing an
executor causes little recomputation.
"""

# Number of propagation steps planned as a single job before the result is materialized.
STEPS_PER_PASS = 4
