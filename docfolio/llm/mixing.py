"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source's target gives each of its documents a fractional copy count. Rounding these independently would miss the
target by many documents. Instead, candidates are paired and word mass is randomly transferred between them until one
is rounded up or down (Deville and Tillé, "Unequal Probability Sampling Without Replacement Through a Splitting
Method", 1998). This preserves the pair's total word mass and each document's expected copy count. The unresolved
candidate advances to the next pairing, in a tree reduction whose group sizes are bounded regardless of source size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from docfolio.functions.values import deterministic_uniform
from docfolio.llm.frames import (
    join_lookup_table,
    document_key,
    temp_column_name,
    word_count,
)
from docfolio.operators.frames import create_small_dataframe, union_all
from docfolio.operators.ordering import with_global_row_number
from docfolio.session import checkpoint

# Approximate number of candidates per node of the reduction tree.
FAN_IN = 64

# Weights keyed by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row.

    Sizes are word counts. A budget of ``scale`` times the total word count is allocated to sources by weight. Targets
    are capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources. Each
    source's sampled size differs from its target by less than one document. The plan depends only on the data and the
    seed, not on row order or partitioning.

    Null is treated as a regular source, and sources without a weight get no copies. Null or empty text has size 0 and
    no copies; long text is counted in full. Rows with null or duplicate ids are distinguished by text and source.
    Duplicates on all three split their copies evenly. Empty input gives empty output, and other columns are ignored.
    """
    plan = _plan_copies(docs, weights, scale, max_copies, seed).selectExpr(
        "*", "explode(sequence(0, n_rows - 1)) AS row_no"
    )
    copies_expr = "int((copies + row_no) DIV n_rows) AS copies"
    return plan.selectExpr(
        "document.doc_id", "source", "size", "source_size", "target", copies_expr
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Resample rows according to the copy counts from ``plan_mix``, preserving the input columns.

    Rows with the same id, text and source are deduplicated, and one representative is used for all their copies.
    """
    key_col = temp_column_name()
    copies_col = temp_column_name()
    plan = _plan_copies(docs, weights, scale, max_copies, seed).filter("copies > 0")
    sampled = docs.withColumn(key_col, document_key("source")).join(
        plan.select("document", "copies").toDF(key_col, copies_col), key_col
    )
    return (
        sampled.dropDuplicates([key_col])
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _plan_copies(
    docs: DataFrame, weights: Weights, scale: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per distinct document, with the total copy count across its ``n_rows`` input rows."""
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "The scale must not be negative, and max_copies must be at least 1."
        )
    doc_sizes = docs.select(
        document_key("source").alias("document"), "source", word_count().alias("size")
    )
    distinct_docs = checkpoint(
        doc_sizes.groupBy("document", "source", "size").agg(count("*").alias("n_rows"))
    )
    sources = checkpoint(
        _compute_source_targets(
            _assign_source_weights(distinct_docs, weights), scale, max_copies
        )
    )

    sampling_rate = least(col("target") / col("source_size"), lit(float(max_copies)))
    plan = join_lookup_table(
        distinct_docs.withColumn("source_key", _source_key()),
        sources,
        "source_key",
        spread_by="document",
    )
    plan = plan.withColumn(
        "expected", when(col("size") > 0, col("n_rows") * sampling_rate).otherwise(0.0)
    )
    candidates = plan.filter("expected > floor(expected)").select(
        "source_key",
        pmod(xxhash64(lit(seed), "document"), "leaves").alias("node"),
        "document",
        col("size").cast("double"),
        expr("size * (expected - floor(expected)) AS words"),
    )
    rounded_up = _pivotal_sample(
        candidates, sources.agg(F.max("leaves")).first()[0] or 1, seed
    ).withColumn("extra", lit(1))
    return plan.join(rounded_up, "document", "left").withColumn(
        "copies", expr("floor(expected) + coalesce(extra, 0)")
    )


def _source_key() -> Column:
    """Return a fixed-width hash of the source as a join key. A null source gets an empty key so it still joins."""
    return unhex(coalesce(sha2("source", 256), lit("")))


def _assign_source_weights(docs: DataFrame, weights: Weights) -> DataFrame:
    weight_values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not weight_values or not all(
        0 <= weight < float("inf") for weight in weight_values
    ):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative."
        )
    sources = docs.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        ceil(count("*") / FAN_IN).alias("leaves"),
    )
    if isinstance(weights, Mapping):
        weight_lookup = create_small_dataframe(
            docs.sparkSession, zip(weights, weight_values), "name string, weight double"
        )
        weighted = sources.join(
            weight_lookup, col("source").eqNullSafe(col("name")), "left"
        )
        return checkpoint(weighted.fillna({"weight": 0.0}))
    numbered = with_global_row_number(sources, [asc_nulls_last("source")])
    return numbered.withColumn(
        "weight",
        lit(weight_values)[((col("row_no") - 1) % len(weight_values)).cast("int")],
    )


def _compute_source_targets(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    capacity = (max_copies * col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = capacity <= level * col("weight")
        remaining_budget = scale * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(capacity, level * col("weight")).alias("target")
            return sources.select(
                _source_key().alias("source_key"), "source_size", "leaves", target
            )
        level = next_level


def _pivotal_sample(candidates: DataFrame, num_leaves: int, seed: int) -> DataFrame:
    """Return the documents to round up. Each node resolves all but one candidate, which it passes to its parent."""
    selected_by_level = []
    while not selected_by_level or FAN_IN ** (len(selected_by_level) - 1) < num_leaves:
        nodes = checkpoint(
            _reduce_nodes(candidates, seed, level=len(selected_by_level))
        )
        selected_by_level.append(nodes.select(explode("raised").alias("document")))
        candidates = nodes.selectExpr(
            "source_key", f"node DIV {FAN_IN} AS node", "held.*"
        )
    is_selected_at_root = deterministic_uniform(seed, lit("root"), "document") * col(
        "size"
    ) < col("words")
    return union_all(
        [*selected_by_level, candidates.filter(is_selected_at_root).select("document")]
    )


def _reduce_nodes(candidates: DataFrame, seed: int, level: int) -> DataFrame:
    """Reduce each node to its rounded-up documents (``raised``) and one unresolved candidate (``held``)."""
    sort_key, draw = (
        deterministic_uniform(seed, lit(f"{name} {level}"), "document").alias(name)
        for name in ("order", "draw")
    )
    queue_entry = struct(
        sort_key,
        draw,
        _sampling_candidate(col("document"), col("size"), col("words")).alias("share"),
    )
    nodes = candidates.repartition("source_key", "node").groupBy("source_key", "node")
    queues = nodes.agg(sort_array(collect_list(queue_entry)).alias("queue"))
    initial_state = expr(
        "struct(queue[0].share AS held, slice(queue.share.document, 1, 0) AS raised)"
    )
    final_state = aggregate(
        expr("slice(queue, 2, size(queue))"), initial_state, _pivotal_step
    )
    return queues.select("source_key", "node", final_state.alias("outcome")).select(
        "source_key", "node", "outcome.*"
    )


def _pivotal_step(state: Column, entrant: Column) -> Column:
    """Apply one pivotal sampling step, giving a random winner the pair's combined word mass, capped at its size.

    If the winner reaches the cap, it is rounded up and the loser keeps the remainder. Otherwise the loser is rounded
    down.
    """
    current = state["held"]
    incoming = entrant["share"]
    total_words = current["words"] + incoming["words"]
    words_on_win = least(current["size"], total_words)
    words_on_loss = greatest(total_words - incoming["size"], lit(0.0))
    current_wins = (
        entrant["draw"] * (words_on_win - words_on_loss)
        < current["words"] - words_on_loss
    )

    def build_next_state(winner: Column, loser: Column) -> Column:
        remainder = _sampling_candidate(
            loser["document"], loser["size"], total_words - winner["size"]
        )
        winner_rounded_up = struct(
            remainder.alias("held"),
            concat(state["raised"], array(winner["document"])).alias("raised"),
        )
        merged = _sampling_candidate(winner["document"], winner["size"], total_words)
        loser_rounded_down = struct(
            merged.alias("held"), state["raised"].alias("raised")
        )
        return when(total_words >= winner["size"], winner_rounded_up).otherwise(
            loser_rounded_down
        )

    return when(current_wins, build_next_state(current, incoming)).otherwise(
        build_next_state(incoming, current)
    )


def _sampling_candidate(document: Column, size: Column, word_mass: Column) -> Column:
    """Build the struct for a candidate whose probability of an extra copy is ``word_mass / size``."""
    return struct(
        document.alias("document"), size.alias("size"), word_mass.alias("words")
    )
