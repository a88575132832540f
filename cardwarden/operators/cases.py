"""Group flagged payments into cases using connected components over shared cards and merchant-hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    xxhash64,
)

from cardwarden.functions.measures import sum_amount_if
from cardwarden.functions.times import HOUR, period_index
from cardwarden.operators.joins import fits_broadcast, join_lookup, join_sized_lookup
from cardwarden.operators.payments import filter_flagged_payments
from cardwarden.runtime import materialize
from cardwarden.schema import CARD, KEY, PREDICTION

_MERCHANT_HOUR_KEY = ["merchant", "hour"]


def group_into_cases(payments: DataFrame) -> DataFrame:
    """Assign each flagged payment to a case, whose ID is the lowest transaction number in the case.

    Payments are linked if they share a card or a merchant-hour (same merchant, same hour). To avoid generating
    pairs of payments, the cards in each merchant-hour are linked to its lowest card number, and connected
    components are computed on the resulting card graph.
    """
    flagged = filter_flagged_payments(payments, PREDICTION).select(
        KEY,
        CARD,
        "amount",
        "merchant",
        period_index(col("cur_time"), HOUR).alias("hour"),
    )
    merchant_hours = flagged.dropna(subset=_MERCHANT_HOUR_KEY).groupBy(
        _MERCHANT_HOUR_KEY
    )
    merchant_hours = merchant_hours.agg(
        F.min(CARD).alias("visit_card"), F.min(KEY).alias("visit_payment")
    )
    linked = materialize(
        join_lookup(flagged, merchant_hours, _MERCHANT_HOUR_KEY, KEY)
        .withColumn("node", coalesce(CARD, "visit_card"))
        .drop(*_MERCHANT_HOUR_KEY)
    )
    components = connected_components(
        linked.select("node", col("visit_card").alias("neighbour"))
    )

    # Payments with no linked card are grouped by merchant-hour, falling back to a single-payment case.
    group_key = coalesce(
        concat(lit("card "), coalesce("component", "node").cast("string")),
        concat(lit("payment "), coalesce("visit_payment", KEY)),
    )
    assigned = join_lookup(linked, components, ["node"], KEY).withColumn(
        "group", group_key
    )
    cases = assigned.groupBy("group").agg(
        F.min(KEY).alias("case_id"),
        count("*").alias("case_payments"),
        count_distinct(CARD).alias("case_cards"),
        sum_amount_if().alias("case_amount"),
    )
    return join_lookup(assigned.select(KEY, "group"), cases, ["group"], KEY).drop(
        "group"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a ``neighbour`` other than itself to a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest
    hash in its neighbourhood, using a new hash in each iteration. The graph shrinks by a constant fraction
    per iteration regardless of its shape, so a chain of n nodes takes O(log n) iterations.
    """
    edges, mappings = _normalize_edges(edges), []
    while edge_count := edges.count():
        priority = struct(xxhash64(lit(len(mappings)), "neighbour"), "neighbour")
        neighbourhoods = edges.selectExpr(
            "stack(4, node, node, node, neighbour, neighbour, node, neighbour, neighbour) AS (node, neighbour)"
        )
        mapping = materialize(
            neighbourhoods.groupBy("node").agg(
                min_by("neighbour", priority).alias("component")
            )
        )
        broadcast = fits_broadcast(mapping, 2 * edge_count)
        mappings.append((mapping, broadcast))
        for _ in range(2):
            # Relabel one endpoint, then swap the endpoints.
            edges = join_sized_lookup(edges, mapping, broadcast, ["node"], "neighbour")
            edges = edges.selectExpr("neighbour AS node", "component AS neighbour")
        edges = _normalize_edges(edges)

    # Compose the mappings in reverse, from the most contracted graph back to the original.
    components, broadcast = (
        mappings.pop() if mappings else (edges.toDF("node", "component"), True)
    )
    for mapping, broadcast_mapping in reversed(mappings):
        joined = join_sized_lookup(
            mapping,
            components.toDF("component", "root"),
            broadcast,
            ["component"],
            "node",
        )
        components = joined.selectExpr("node", "coalesce(root, component) AS component")
        broadcast = broadcast_mapping
        components = components if broadcast else materialize(components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    ordered = edges.filter("node != neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialize(ordered.distinct())
