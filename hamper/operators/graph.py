"""PageRank over the site's page-to-page navigation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamper.session import work_dir


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
              tol: float = 1e-10, max_iter: int = 1000, steps_per_check: int = 10) -> DataFrame:
    """Weighted PageRank with the rank of pages without out-links spread evenly.

    nodes: `node`; edges: `src`, `dst`, `weight` (self-loops removed by the
    caller). The result is the fixed point of
    rank = (1 - d)/N + d * (in-flow + dangling mass / N).

    When dangling mass and teleportation are both spread uniformly, that
    fixed point is proportional to the solution of x = (1 - d)/N + d * P x,
    where pages without out-links simply leak their mass (Langville and
    Meyer, "Deeper inside PageRank", 2004). So each step is only a join of
    the current vector with the normalised out-edges and one sum by
    destination, and the vector is scaled to sum 1 once at the end.

    Steps run until the L1 change over a block of steps is below `tol`.
    After each block the vector is checkpointed into the session's
    checkpoint folder, which cuts the lineage and survives lost executors.
    """
    work_dir(nodes.sparkSession)
    nodes = nodes.select("node").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    flow = (edges.join(out_w, "src")
            .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
            .checkpoint())
    base = (1.0 - damping) / n
    zero = nodes.select("node", F.lit(0.0).alias("_c"))
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    for _ in range(0, max_iter, steps_per_check):
        prev = x
        for _ in range(steps_per_check):
            sent = (flow.join(x.withColumnRenamed("node", "src"), "src")
                    .select(F.col("dst").alias("node"), (F.col("x") * F.col("_p")).alias("_c")))
            # Zero rows for every page keep pages without in-links in the result
            # without a second join.
            x = (sent.unionByName(zero).groupBy("node")
                 .agg((F.lit(base) + F.lit(damping) * F.sum("_c")).alias("x")))
        x = x.checkpoint()
        change = (x.join(prev.withColumnRenamed("x", "_old"), "node")
                  .agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0])
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
