"""Estimate each agency's effect on pay, controlling for its mix of civil service titles.

Pay is modelled as the overall mean plus an agency effect plus a title effect, with a ridge
penalty on every effect. The posting count and total pay of each (agency, title) cell are
sufficient statistics. The normal equations over those cells are solved by conjugate gradients:
on the driver when there are few enough cells, and with distributed joins otherwise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from vacantia.functions.pay import PAY_COLUMN
from vacantia.operators.cleaning import filter_valid_pay
from vacantia.operators.features import prepare_postings
from vacantia.sources.scratch import stage_with_metrics
from vacantia.sources.tables import read_postings

PENALTY = 1.0

# Maximum number of cells (32 bytes each) to solve in driver memory.
MAX_LOCAL_CELLS = 2_000_000

# Convergence tolerance, relative to the initial residual norm.
_TOLERANCE = 1e-11
MAX_STEPS = 1000


def _should_continue(errors: list[float]) -> bool:
    """Return whether another iteration is needed, given the history of squared residual norms."""
    if not errors[-1] > _TOLERANCE**2 * errors[0]:
        return False
    if len(errors) > MAX_STEPS:
        raise ArithmeticError(
            f"The agency effects did not converge in {MAX_STEPS} steps"
        )
    return True


def _solve_in_memory(cells: DataFrame) -> DataFrame:
    agency, title, counts, excess = (
        column.to_numpy() for column in cells.toArrow().columns
    )
    nodes, src = np.unique(np.concatenate([agency, title]), return_inverse=True)
    dst = np.roll(src, len(counts))
    weights = np.tile(counts, 2)
    diagonal = np.bincount(src, weights) + PENALTY

    effects = np.zeros(len(nodes))
    residual = np.bincount(src, np.tile(excess, 2))
    direction = residual / diagonal
    errors = [residual @ direction]
    while _should_continue(errors):
        matvec = diagonal * direction + np.bincount(src, weights * direction[dst])
        step = errors[-1] / (direction @ matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        errors.append(residual @ (residual / diagonal))
        direction = residual / diagonal + errors[-1] / errors[-2] * direction
    return cells.sparkSession.createDataFrame(
        pa.table({"node": nodes, "effect": effects})
    )


def _solve_by_joins(cells: DataFrame) -> DataFrame:
    """Solve with one job per iteration, which also gives the error as a function of step size."""
    edges = cells.selectExpr(
        "stack(2, agency, title, title, agency) AS (node, opposite)", "*"
    )
    nodes = edges.groupBy("node").agg(
        (F.sum("rows") + PENALTY).alias("diagonal"),
        F.sum("excess").alias("residual"),
        lit(0.0).alias("effect"),
    )
    precond_residual = expr("residual / diagonal")
    sq_norm = expr("sum(residual * residual / diagonal)")
    nodes, sums = stage_with_metrics(
        nodes.withColumn("direction", precond_residual), error=sq_norm
    )
    errors = [sums["error"]]
    while _should_continue(errors):
        neighbour_sums = (
            edges.join(nodes.selectExpr("node AS opposite", "direction"), "opposite")
            .groupBy("node")
            .agg(expr("sum(rows * direction) AS pull"))
        )
        matvec = expr("diagonal * direction + pull AS image")
        nodes, sums = stage_with_metrics(
            nodes.join(neighbour_sums, "node").select(*nodes.columns, matvec),
            error=sq_norm,
            curvature=expr("sum(direction * image)"),
            linear=expr("sum(2 * residual * image / diagonal)"),
            quadratic=expr("sum(image * image / diagonal)"),
        )
        step = sums["error"] / sums["curvature"] if sums["error"] else 0.0
        errors.append(
            abs(sums["error"] - step * (sums["linear"] - step * sums["quadratic"]))
        )
        nodes = nodes.withColumns(
            {
                "effect": col("effect") + step * col("direction"),
                "residual": col("residual") - step * col("image"),
            }
        ).drop("image")
        momentum = errors[-1] / errors[-2] * col("direction")
        nodes = nodes.withColumn("direction", precond_residual + momentum)
    return nodes.select("node", "effect")


def compute_adjusted_agency_pay(
    postings: DataFrame, max_local_cells: int = MAX_LOCAL_CELLS
) -> DataFrame:
    """Return each agency's mean pay, both raw and adjusted to the overall title mix."""
    valid_df = filter_valid_pay(
        prepare_postings(postings, "agency", "civil_service_title", PAY_COLUMN)
    )
    by_agency_title = valid_df.groupBy("agency", "civil_service_title")
    cells, metrics = stage_with_metrics(
        by_agency_title.agg(
            count("*").alias("rows"), F.sum(PAY_COLUMN).alias("pay_sum")
        ),
        cells=count("*"),
        mean=expr("coalesce(sum(pay_sum) / sum(rows), 0)"),
    )
    cell_count = metrics["cells"]
    mean = metrics["mean"]

    agency_node = xxhash64(lit("agency"), "agency")
    equations = cells.select(
        agency_node.alias("agency"),
        xxhash64(lit("title"), "civil_service_title").alias("title"),
        "rows",
        (col("pay_sum") - mean * col("rows")).alias("excess"),
    )
    solve = _solve_in_memory if cell_count <= max_local_cells else _solve_by_joins
    agencies = (
        cells.groupBy("agency")
        .agg(
            F.sum("rows").alias("posting_count"),
            expr("sum(pay_sum) / sum(rows) AS avg_salary"),
        )
        .join(solve(equations), agency_node == col("node"))
    )
    mean_effect = agencies.selectExpr(
        "sum(effect * posting_count) / sum(posting_count)"
    ).scalar()
    adjusted_salary = (mean + col("effect") - mean_effect).alias("adjusted_salary")
    return agencies.select("agency", "posting_count", "avg_salary", adjusted_salary)


def adjusted_agency_pay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay across agencies, adjusted for title mix."""
    return compute_adjusted_agency_pay(read_postings(spark, data_dir))
