"""Score each category by the probability that browsing from it ends in a purchase.

Sessions are modeled as random walks over categories that end in a purchase or an exit. The
transition counts define an absorbing Markov chain, whose purchase probabilities solve
``p = direct + transitions @ p``.

The system is solved by block Jacobi iteration. Tasks solve blocks of categories exactly, using the
other blocks' probabilities from the previous iteration. Blocks are assigned by visit count, so a bot
that cycles through a few categories stays within one block and cannot slow convergence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.events import is_behavior
from shoptrail.operators.cleaning import clean
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ordered import (
    hour_block,
    previous,
    with_global_row_number,
    with_previous,
)
from shoptrail.operators.sessions import (
    build_activity_spans,
    assign_session_seq,
    slot_start,
)
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import Stored, materialize

# Limits each block's transition count matrix to 32 MB.
CATEGORIES_PER_BLOCK = 2_000

# Maximum error allowed in any probability, and the number of iterations between convergence checks.
TOLERANCE = 1e-10
ITERATIONS_PER_CHECK = 4


def category_purchase_chance(
    log: DataFrame, rules: Rules = DEFAULT_RULES, block_size: int = CATEGORIES_PER_BLOCK
) -> DataFrame:
    """Return each category's purchase probability and its ``visits`` up to a first purchase or exit."""
    transitions = materialize(
        _count_transitions(clean(log, rules), rules.gap), "category-arrivals"
    ).frame
    categories = materialize(_aggregate_category_stats(transitions), "categories")
    # Self-loops only delay absorption, so they are excluded from both sides of the equation.
    edges = (
        transitions.filter(col("origin") != col("target"))
        .groupBy(col("origin").alias("category_id"), "target")
        .agg(F.sum("count").alias("moves"))
    )
    probabilities = _solve_purchase_probabilities(categories, edges, block_size)
    return categories.frame.join(probabilities, "category_id").select(
        "category_id", "visits", "purchase_chance"
    )


def _count_transitions(events: DataFrame, gap: int) -> DataFrame:
    """Count visits by previous category (``origin``), ``target`` and session outcome (``bought``)."""
    timestamp = col("timestamp")
    spans = build_activity_spans(
        events, ["user_id"], gap, buy=F.min(when(is_behavior("buy"), timestamp))
    )
    session_window = Window.partitionBy("user_id", "session_seq")
    slots = assign_session_seq(spans, ["user_id"], gap).select(
        "user_id",
        "slot",
        F.min("session_start").over(session_window).alias("session_start"),
        F.min("buy").over(session_window).alias("first_buy"),
    )
    order_cols = ["timestamp", "category_id"]
    visits = events.filter(~is_behavior("buy")).select("user_id", *order_cols).dropna()
    is_same_session = previous("timestamp") >= col("session_start")
    return (
        with_previous(visits, ["user_id"], order_cols, hour_block(), carry=order_cols)
        .withColumn("slot", slot_start(timestamp, gap))
        .join(slots, ["user_id", "slot"])
        .filter(timestamp <= coalesce("first_buy", timestamp))
        .groupBy(
            when(is_same_session, previous("category_id")).alias("origin"),
            col("category_id").alias("target"),
            col("first_buy").isNotNull().alias("bought"),
        )
        .count()
    )


def _aggregate_category_stats(transitions: DataFrame) -> DataFrame:
    """Count each category's visits, ``departures`` (excluding self-loops) and ``purchases``.

    The last visit in a converting session counts as a departure to the purchase state.
    """
    count = col("count")
    is_incoming = col("sign") > 0
    endpoints = stack(lit(2), col("target"), lit(1), col("origin"), lit(-1))
    is_self_loop = col("origin").eqNullSafe(col("target"))
    return (
        transitions.select("*", endpoints.alias("category_id", "sign"))
        .dropna(subset=["category_id"])
        .groupBy("category_id")
        .agg(
            F.sum(when(is_incoming, count)).alias("visits"),
            F.sum(when(is_incoming & ~is_self_loop, count)).alias("departures"),
            F.sum(when(col("bought"), count * col("sign")).otherwise(0)).alias(
                "purchases"
            ),
        )
    )


def _solve_purchase_probabilities(
    categories: Stored, edges: DataFrame, block_size: int
) -> DataFrame:
    """Solve for the purchase probabilities. The unabsorbed mass (``walking``) bounds the error."""
    ranked = with_global_row_number(categories.frame, [desc("visits"), "category_id"])
    category_blocks = materialize(
        ranked.withColumn("block", ceil(col("position") / block_size)), "blocks"
    )
    block_lookup = category_blocks.select("category_id", "block")
    edges = join_lookup(edges, block_lookup, ["category_id"])
    edges = join_lookup(
        edges, block_lookup.renamed(category_id="target", block="to_block"), ["target"]
    )
    edges, is_intra_block = materialize(edges, "category-moves").frame, col(
        "block"
    ) == col("to_block")
    adjacency_list = collect_list(struct("target", "moves")).alias("near")
    intra_block_edges = (
        edges.filter(is_intra_block).groupBy("category_id").agg(adjacency_list)
    )
    equations = materialize(
        category_blocks.frame.join(intra_block_edges, "category_id", "left"),
        "equations",
    ).frame

    def solve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("category_id").combine_chunks().to_batches()[0]
        ids = block["category_id"].to_numpy()
        neighbors = block["near"]
        targets, counts = (field.to_numpy() for field in neighbors.flatten().flatten())
        coefficients = np.diag(block["departures"].to_numpy().astype(float))
        coefficients[
            neighbors.value_parent_indices().to_numpy(), np.searchsorted(ids, targets)
        ] -= counts
        rhs = np.column_stack([block["bought"].to_numpy(), block["open"].to_numpy()])
        probabilities, unabsorbed = np.linalg.solve(coefficients, rhs).clip(0.0, 1.0).T
        return pa.table(
            {
                "category_id": ids,
                "purchase_chance": probabilities,
                "walking": unabsorbed,
            }
        )

    def run_iteration(state: DataFrame) -> DataFrame:
        cross_block_terms = (
            edges.filter(~is_intra_block)
            .join(state.withColumnRenamed("category_id", "target"), "target")
            .groupBy("category_id")
            .agg(
                F.sum(col("moves") * col("purchase_chance")).alias("bought"),
                F.sum(col("moves") * col("walking")).alias("open"),
            )
        )
        return (
            equations.join(cross_block_terms, "category_id", "left")
            .fillna(0, ["bought", "open"])
            .withColumn("bought", col("bought") + col("purchases"))
            .groupBy("block")
            .applyInArrow(
                solve_block, "category_id long, purchase_chance double, walking double"
            )
        )

    initial_values = {"purchase_chance": lit(0.0), "walking": lit(1.0)}
    state = run_iteration(equations.select("category_id").withColumns(initial_values))
    while True:
        checkpoint = materialize(state, "chances", error=zeroifnull(F.max("walking")))
        state = checkpoint.frame
        if checkpoint.measured["error"] <= TOLERANCE:
            return state.drop("walking")
        for _ in range(ITERATIONS_PER_CHECK):
            state = run_iteration(state)
