"""Resolve transfer chains so that all recordings of a call share one timeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.operators.archive import timed_rows
from twotrack.runtime import materialize, materialize_and_count

_JUMPS_PER_PASS = 3


def stitch_transfers(call_log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the ``root_path`` of each logged recording's chain, with its ``depth`` and ``offset_ms`` from the root.

    Uses pointer jumping: each transferred recording's ancestor is replaced by that ancestor's own. The distance
    covered quadruples with each iteration, so even very long chains converge quickly. If an iteration resolves no
    further recordings to a root, the remaining ones are in or lead to a cycle and are marked ``looped``.
    """
    links, n_unresolved = materialize_and_count(
        _direct_links(call_log, archive), "links", "is_open"
    )
    prev_n_unresolved = None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        updated_links = links
        for _ in range(_JUMPS_PER_PASS):
            updated_links = _jump_pointers(updated_links, links)
        prev_n_unresolved = n_unresolved
        links, n_unresolved = materialize_and_count(updated_links, "links", "is_open")
    has_cycle = F.col("is_open").eqNullSafe(True)
    return call_log.join(links, "path", "left").select(
        "path",
        F.when(~has_cycle, F.coalesce("ancestor", "path")).alias("root_path"),
        F.when(~has_cycle, F.zeroifnull("depth")).alias("depth"),
        F.when(~has_cycle, F.zeroifnull("offset_ms")).alias("offset_ms"),
        has_cycle.alias("looped"),
    )


def _direct_links(call_log: DataFrame, archive: DataFrame) -> DataFrame:
    """Link each recording to its predecessor in the call log. Most recordings are roots and have no link."""
    durations = (
        timed_rows(archive, "path")
        .groupBy("path")
        .agg(F.max("end_ms").alias("duration_ms"))
    )
    predecessors = call_log.join(durations, "path", "left").select(
        F.col("path").alias("previous_path"), "duration_ms"
    )
    return call_log.join(
        materialize(predecessors, "durations"), "previous_path"
    ).select(
        "path",
        F.col("previous_path").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.zeroifnull("duration_ms").alias("offset_ms"),
        F.lit(True).alias("is_open"),
    )


def _jump_pointers(links: DataFrame, ancestor_links: DataFrame) -> DataFrame:
    """Extend each unresolved link by its ancestor's link in ``ancestor_links``. An ancestor without one is a root."""
    # Resolved links never match. Use their own path as the join key to avoid skew on common roots.
    join_condition = F.expr(
        "far.path = if(own.is_open, own.ancestor, own.path) AND own.is_open"
    )
    joined = links.alias("own").join(
        ancestor_links.alias("far"), join_condition, "left"
    )
    return joined.selectExpr(
        "own.path",
        "coalesce(far.ancestor, own.ancestor) AS ancestor",
        "own.depth + coalesce(far.depth, 0) AS depth",
        "own.offset_ms + coalesce(far.offset_ms, 0) AS offset_ms",
        "coalesce(far.is_open, false) AS is_open",
    )
