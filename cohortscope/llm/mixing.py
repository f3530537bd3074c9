"""Mix sources to target weights at block granularity, using only DataFrame functions.

1. Each source's words are concatenated and split into fixed-length blocks.
2. Every slot of every output shard samples a source, which gives each shard multinomial counts.
   Draws beyond a source's target are discarded and any shortfall is assigned to random shards,
   so the totals are exact.
3. Each source's draws are numbered across shards. Every epoch maps these numbers through a
   pseudorandom permutation of the source's blocks, so it samples without replacement.
4. The slots are joined to the blocks on the resulting block index.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.grouping import salted_left_join, with_prefix_sums
from cohortscope.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from cohortscope.operators.ordering import with_row_number
from cohortscope.session import truncate_lineage

NUM_SECTIONS = 4096
SHARDS_PER_SECTION = 256
TICKET_CELLS = 2**16
SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixSettings:
    """Mix options. ``volume`` scales the corpus word count; ``max_epochs`` caps source repeats."""

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """Assignment of words to output slots. ``origin`` wraps the source in a null-safe join key.

    ``documents`` has one row per input row, numbered by ``row_no`` within its origin. ``pieces``
    has one row per contiguous run of a document's words in a slot: ``shard``, ``slot``, ``epoch``,
    the ``offset`` in the block, and ``start`` and ``length`` in the document.
    """

    rows: DataFrame
    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per row."""
        sampled_counts = self.pieces.groupBy("origin", "row_no").agg(
            F.sum("length").alias("taken")
        )
        targets = self.sources.select("origin", "source_size", "target")
        usage_df = salted_left_join(self.documents, targets, "origin", "row_no")
        usage_df = usage_df.join(sampled_counts, ["origin", "row_no"], "left").fillna(
            0, "taken"
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self) -> DataFrame:
        """Return the mixed corpus as the ``source`` and ``words`` of each ``shard`` and ``slot``."""
        run = F.struct("shard", "slot", "offset", "start", "length")
        tokenised = self._with_rows(run).withColumn(
            "words", _extract_matches("text", WORD_PATTERN)
        )
        runs_with_words = F.transform(
            "runs", lambda run: run.withField("words", _slice_words(run))
        )
        runs_by_slot = tokenised.select(
            "origin.source", F.inline(runs_with_words)
        ).groupBy("shard", "slot", "source")
        sorted_runs = F.sort_array(F.collect_list(F.struct("offset", "words")))
        return runs_by_slot.agg(F.flatten(sorted_runs["words"]).alias("words"))

    def texts(self) -> DataFrame:
        """Return the input ``row``, ``epoch`` and sampled ``text`` for each document and epoch.

        A fully sampled document keeps its text. Otherwise each word keeps its trailing whitespace.
        """
        doc_epochs = self._with_rows(F.struct("start", "length"))
        is_fully_sampled = F.col("taken") == F.col("size")
        doc_epochs = doc_epochs.withColumn(
            "words",
            F.when(
                ~is_fully_sampled,
                _extract_matches("text", WORD_PATTERN + WHITESPACE_PATTERN),
            ),
        )
        partial_text = F.array_join(F.flatten(F.transform("runs", _slice_words)), "")
        text = F.when(F.isnull("words"), F.col("text")).otherwise(partial_text)
        return doc_epochs.select("row", "epoch", text.alias("text"))

    def _with_rows(self, run: Column) -> DataFrame:
        """Collect the sampled runs per document and epoch, and join them to the input rows."""
        join_keys = ["origin", "identity"]
        doc_epochs = self.pieces.groupBy(*join_keys, "row_no", "size", "epoch").agg(
            F.sort_array(F.collect_list(run)).alias("runs"),
            F.sum("length").alias("taken"),
        )
        return doc_epochs.join(self.rows, join_keys)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    cycle_index = (F.col("row_no") - 1) % len(weight_cycle)
    weight = F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias(
        "weight"
    )
    return with_row_number(sources, [F.asc_nulls_last("source")]).select(
        "source", weight
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Allocate the word budget across sources by ``weights``, a table of ``source`` and ``weight``.

    Words that a source cannot supply within ``max_epochs`` are reallocated to the others by weight.
    Each source contributes its target, rounded to a whole word; its last block and last draw may be
    partial. The result depends only on the rows and the seed.

    Null is a valid source, and a source without a weight contributes nothing. Null and empty texts
    have size 0 and are never sampled. Every row is a separate document, even if its id is null or
    duplicated. A long text can span multiple blocks. Other columns, regardless of name, are
    preserved in the ``row`` struct. Empty input produces an empty mixture.
    """
    key = {
        "origin": F.struct(F.col(source_col).alias("source")),
        "identity": F.struct(
            F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest")
        ),
    }
    key_cols = [column.alias(name) for name, column in key.items()]
    word_count = F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN))).cast(
        "long"
    )
    doc_sizes = truncate_lineage(docs.select(*key_cols, word_count.alias("size")))
    sources = truncate_lineage(_plan_sources(doc_sizes, weights, settings))

    section = F.pmod(F.xxhash64("identity", F.lit(settings.seed)), F.lit(NUM_SECTIONS))
    sum_exprs = {"position": F.col("size"), "row_no": F.lit(1)}
    doc_positions = with_prefix_sums(
        doc_sizes, sum_exprs, ["origin"], section, ["identity"]
    )
    documents = truncate_lineage(
        doc_positions.withColumn("doc_id", F.col("identity.doc_id"))
    )
    slots = truncate_lineage(
        _assign_slots(_assign_draws_to_shards(sources, settings), settings)
    )
    pieces = _join_blocks(slots, documents, settings.block_words)

    rows = docs.select(*key_cols, F.struct("*").alias("row")).dropDuplicates(list(key))
    return Mixture(
        rows.withColumn("text", F.col("row")[text_col]), sources, documents, pieces
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up all
    positions, and a hash shared by both members of a pair decides whether they swap.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        pair_hash = F.xxhash64(key, round_no, F.greatest(position, partner))
        return F.when(pair_hash < 0, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size, ``target``, word ``quota``, ``n_blocks`` and ``draws`` count."""
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, "origin", "left").withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "limit": F.col("source_size") * settings.max_epochs,
        }
    )
    sources = truncate_lineage(sources)
    target = F.least(
        "limit", F.col("weight") * _solve_words_per_weight(sources, settings.volume)
    )
    quota = F.round(target).cast("long")
    size = F.greatest("source_size", F.lit(1))
    n_blocks = F.ceil(size / settings.block_words)
    n_draws = _int_div(quota, size) * n_blocks + F.ceil(
        quota % size / settings.block_words
    )
    return sources.withColumns(
        {"target": target, "quota": quota, "n_blocks": n_blocks, "draws": n_draws}
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Find the words per unit weight by water-filling, until no more sources hit their limit."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("limit") <= F.col("weight") * words_per_weight
        remaining_words = volume * F.sum("source_size") - F.sum(
            is_capped.cast("long") * F.col("limit")
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        n_capped, estimate = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_words, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or estimate is None:
            return words_per_weight
        words_per_weight = max(words_per_weight, estimate)
        prev_n_capped = n_capped


def _assign_draws_to_shards(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per zero-based ``draw`` of each source, with its assigned ``shard``."""
    plan = F.struct("source_size", "quota", "n_blocks", "draws").alias("plan")
    active_sources = sources.filter("draws > 0").select("origin", plan)
    n_draws = F.col("plan.draws")
    n_sources, n_slots = active_sources.agg(
        F.count("*"), F.coalesce(F.sum(n_draws), F.lit(1))
    ).first()
    n_shards = math.ceil(n_slots / settings.shard_blocks)
    cell_width = math.ceil(n_slots / max(n_sources, TICKET_CELLS))

    # Lottery sampling: each source owns a contiguous range of tickets, one per draw. Binning the
    # tickets into cells turns the range join into an equi-join.
    section = F.pmod(F.xxhash64("origin"), F.lit(NUM_SECTIONS))
    ticket_ranges = with_prefix_sums(
        active_sources, {"first_ticket": n_draws}, [], section, ["origin"]
    )
    first_ticket = F.col("first_ticket")
    last_ticket = F.col("first_ticket") + n_draws - 1
    cells = F.sequence(
        _int_div(first_ticket, cell_width), _int_div(last_ticket, cell_width)
    )
    ticket = F.pmod(F.xxhash64("id", F.lit(settings.seed)), F.lit(n_slots))
    slots = sources.sparkSession.range(n_slots).withColumns(
        {
            "shard": _int_div(F.col("id"), settings.shard_blocks),
            "ticket": ticket,
            "cell": _int_div(ticket, cell_width),
        }
    )
    candidates = slots.join(ticket_ranges.withColumn("cell", F.explode(cells)), "cell")
    matched = candidates.filter(F.col("ticket").between(first_ticket, last_ticket))
    counts = matched.groupBy("origin", "plan", "shard").count()

    # Append an overflow shard with each source's full draw count; capping trims it to the shortfall.
    overflow = active_sources.withColumns(
        {"shard": F.lit(n_shards).cast("long"), "count": n_draws}
    )
    return _number_draws(
        truncate_lineage(counts.unionByName(overflow)), n_shards, settings.seed
    )


def _number_draws(counts: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Number each source's draws consecutively across shards, capped at its planned draw count."""
    # These few rows expand into a lot of work, which AQE would otherwise coalesce into one task.
    n_partitions = min(
        n_shards, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_draws = F.col("plan.draws")
    section = _int_div(F.col("shard"), SHARDS_PER_SECTION)
    counts = with_prefix_sums(
        counts, {"first": F.col("count")}, ["origin"], section, ["shard"]
    )
    draw_indices = F.sequence(
        "first", F.least(F.col("first") + F.col("count"), n_draws) - 1
    )
    valid_counts = counts.filter(F.col("first") < n_draws).repartition(
        n_partitions, "origin", "shard"
    )
    draws = valid_counts.select(
        "origin", "plan.*", "shard", F.explode(draw_indices).alias("draw")
    )
    random_shard = F.pmod(F.xxhash64("origin", "draw", F.lit(seed)), F.lit(n_shards))
    shard = F.when(F.col("shard") < n_shards, F.col("shard")).otherwise(random_shard)
    return draws.withColumn("shard", shard).repartition(n_partitions, "shard")


def _assign_slots(draws: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each draw a ``slot`` in its shard, a ``block`` and the number of ``words`` to take."""
    epoch = _int_div(F.col("draw"), F.col("n_blocks"))
    index = F.col("draw") % F.col("n_blocks")
    n_full_blocks = _int_div(F.col("source_size"), settings.block_words)
    key = F.xxhash64("origin", epoch, F.lit(settings.seed))
    sort_hash = F.xxhash64("draw", "origin", F.lit(settings.seed))
    shard_window = Window.partitionBy("shard").orderBy(sort_hash, "origin", "draw")
    preceding_words = epoch * F.col("source_size") + index * settings.block_words
    # A source's trailing partial block is not permuted, so it is only drawn at the end of an epoch.
    block = F.when(
        index < n_full_blocks, permute_index(index, n_full_blocks, F.col("key"))
    ).otherwise(index)
    return draws.withColumn("key", key).select(
        "origin",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(F.col("quota") - preceding_words, F.lit(settings.block_words)).alias(
            "words"
        ),
    )


def _join_blocks(slots: DataFrame, documents: DataFrame, block_words: int) -> DataFrame:
    """Join slots to documents by block and return the run of words in each overlap."""
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("size")
    blocks = F.sequence(
        _int_div(doc_start, block_words), _int_div(doc_end - 1, block_words)
    )
    doc_blocks = documents.filter("size > 0").withColumn("block", F.explode(blocks))
    block_start = F.col("block") * block_words
    run_start = F.greatest(doc_start, block_start)
    run = {
        "offset": run_start - block_start,
        "start": run_start - doc_start,
        "length": F.least(doc_end, block_start + F.col("words")) - run_start,
    }
    runs = slots.join(doc_blocks, ["origin", "block"]).withColumns(run)
    return runs.filter("length > 0").drop("words")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))


def _extract_matches(text_col: str, pattern: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(pattern), 0)


def _slice_words(run: Column) -> Column:
    return F.slice("words", run["start"].cast("int") + 1, run["length"].cast("int"))
