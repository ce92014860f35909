"""rankloom: undamped link-rank propagation and graph-file tooling on Spark.

The package scores the nodes of a directed multigraph by passing rank along
its links for a fixed number of synchronous iterations, with no damping:

    x_0(u) = 1/N                        for every node u with an out-link
    y_k(v) = sum over links (u, v) of x_{k-1}(u) / d(u)
    x_k(u) = y_k(u) if u has an in-link, else x_{k-1}(u)
    result = y_K                        one row per node with an in-link

Everything is expressed with DataFrame operators so the graph never has to
fit on one machine.  Sub-packages:

* ``functions``  -- column expressions (tokenising, numbers, host names, id folding)
* ``sources``    -- readers and writers for graph, state and rank text formats
* ``operators``  -- table operators (adjacency, degrees, contributions, reports)
* ``plans``      -- the iterative rank computation and file-to-file jobs
* ``streaming``  -- incremental ingestion and degree/adjacency/rank tables
"""

__version__ = "0.1.0"
