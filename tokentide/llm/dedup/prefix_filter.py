"""Prefix filtering for exact set similarity joins, without enumerating all pairs in large groups.

Each set is ordered by ascending element frequency. The overlap of two sets is bounded by the number of
elements each has from their first shared element onwards (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). A set is therefore indexed only under the prefix elements where that bound can
still meet the similarity threshold, and each entry records the maximum size of a matching set.
"""

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.runtime import stored

_SIZE_FILTER = "size <= other.largest_partner AND other.size <= largest_partner"


def build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of prefix shingles from the ``node`` and ``shingles`` columns.

    Returns ``shingle``, ``node``, the set's ``size`` and ``largest_partner`` (the maximum size of a matching set).
    """
    node_shingles = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = stored(
        node_shingles.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    max_overlap = "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle DESC))"
    entries = node_shingles.join(shared_shingles, "shingle").select(
        "shingle",
        "node",
        "size",
        *named_columns(
            largest_partner=f"{max_overlap} * {100 + percent} div {percent} - size"
        ),
    )
    return stored(entries.filter(f"100 * largest_partner >= {percent}L * size"))


def generate_centre_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return candidate pairs of each indexed ``node`` and its shingle's centre, ``other``.

    The centre is the set with the least unique content. Among many variants of a text this is the
    original, so these pairs connect nearly all nodes that can be linked.
    """
    centre_expr = "max_by(struct(node, size, largest_partner), struct(largest_partner - size, node))"
    centres = (
        prefix_index.groupBy("shingle")
        .agg(*named_columns(other=centre_expr, filed="count(*)"))
        .filter("filed > 1")
    )
    candidates = prefix_index.join(stored(centres), "shingle").filter(
        f"node != other.node AND {_SIZE_FILTER}"
    )
    return candidates.selectExpr("node", "other.node AS other")


def generate_cross_component_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return all candidate pairs (``node``, ``other``) whose ``component`` values differ.

    For each shingle, only nodes outside its largest component probe the index, which avoids
    pairwise comparisons within a very large component.
    """
    cross_component_shingles = (
        prefix_index.groupBy("shingle", "component")
        .agg(
            *named_columns(
                filed="count(*)", smallest="min(size)", reach="max(largest_partner)"
            )
        )
        .groupBy("shingle")
        .agg(
            *named_columns(
                leader="max_by(component, filed)",
                smallest="min(smallest)",
                reach="max(reach)",
                rivals="count(*)",
            )
        )
        .filter("rivals > 1 AND smallest <= reach")
    )
    eligible_entries = prefix_index.join(
        stored(cross_component_shingles), "shingle"
    ).filter("smallest <= largest_partner AND size <= reach")
    eligible_entries = stored(
        eligible_entries.select(
            *prefix_index.columns, *named_columns(is_stray="component != leader")
        )
    )
    other_entries = eligible_entries.selectExpr(
        "shingle", "struct(node, size, largest_partner, component) AS other"
    )
    candidates = (
        eligible_entries.filter("is_stray")
        .join(other_entries, "shingle")
        .filter(f"component != other.component AND {_SIZE_FILTER}")
    )
    return candidates.selectExpr("node", "other.node AS other")
