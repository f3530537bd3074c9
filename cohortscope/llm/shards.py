"""Size-bounded corpus shards, with corpus-wide keyed aggregation sent back to each shard.

A corpus has about as many word n-grams as words, too many to shuffle as one row each. Each shard
therefore pre-aggregates its n-grams to one record per distinct key and sends them as arrays, one
row per key range.

No task exchanges data with more than ``FAN_OUT`` others. With more shards than that, records are
routed over several hops and combined at each relay, and the totals return along the same route.
This keeps messages large and limits skew: a key that occurs in every document costs a task at most
``FAN_OUT`` records.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.arrays import (
    build_binary_array,
    flatten,
    lengths_to_row_indices,
    run_offsets,
)
from cohortscope.operators.lookup import lookup_join
from cohortscope.session import checkpoint_and_free_shuffles

SHARD_BYTES = 4 * 2**20
BYTES_PER_ROW = 64
FAN_OUT = 8192
COPIES_PER_RUN = 2**14

# A small corpus is still split into up to FEW_SHARDS shards of at least SMALL_SHARD_BYTES each.
FEW_SHARDS, SMALL_SHARD_BYTES = 16, 2**18

Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class Hop:
    """One routing step from a shard towards a key's range partition.

    Shards and ranges are numbered in base ``fan_out``. A hop replaces the sender's digit at place
    value ``stride`` with the corresponding digit of the range.
    """

    n_ranges: int
    fan_out: int
    stride: int

    def receivers(self, keys: np.ndarray, sender: int) -> np.ndarray:
        """Return the next receiver of each key. A sender's sorted keys map to sorted receivers."""
        key_range = (((keys >> 32) * np.uint64(self.n_ranges)) >> 32).astype(np.int64)
        range_digit, sender_digit = (
            number // self.stride % self.fan_out for number in (key_range, sender)
        )
        return sender + (range_digit - sender_digit) * self.stride


def plan_hops(n_shards: int, max_fan_out: int) -> list[Hop]:
    """Return the fewest hops of equal fan-out that connect every shard to every key range."""
    n_hops = next(n for n in count(1) if max_fan_out**n >= n_shards)
    fan_out = next(width for width in count(1) if width**n_hops >= n_shards)
    return [
        Hop(fan_out**n_hops, fan_out, fan_out**digit)
        for digit in reversed(range(n_hops))
    ]


@dataclass(frozen=True)
class KeyedAggregation:
    """The schema of the records that shards emit, and how they are aggregated by key.

    ``fields`` maps each column to its dtype and ``merge`` maps each value column to its ufunc. The
    remaining columns form the grouping key; the first is named ``key`` and is a 64-bit hash. If
    ``wanted(totals, record)`` is true, the record's sender receives the ``reply`` columns of that
    key's totals. The predicate must remain true after the record is merged with other records.
    """

    fields: Mapping[str, str]
    merge: Mapping[str, np.ufunc]
    wanted: Callable[[Records, Records], np.ndarray]
    reply: Sequence[str]

    def report(self, records: Records, sender: int, hop: Hop) -> pa.Table:
        """Combine a shard's or relay's records by key and pack them as next-hop messages."""
        totals, _ = self._combine(records)
        ordered_columns = {name: totals[name] for name in self.fields}
        return self._pack(ordered_columns, hop.receivers(totals["key"], sender), sender)

    def answer(
        self,
        requests: pa.Table,
        columns: Sequence[str],
        relayed_totals: pa.Table | None = None,
    ) -> pa.Table:
        """Build responses with ``columns`` of the totals for the records that satisfy ``wanted``.

        A range partition aggregates the requests itself. A relay forwards ``relayed_totals``.
        """
        records = self.read(requests)
        request_sizes = np.diff(flatten(requests["key"], self.fields["key"])[1])
        senders = np.repeat(requests["sender"].to_numpy(), request_sizes)
        if relayed_totals is None:
            totals, total_idx = self._combine(records)
        else:
            totals = self.read(relayed_totals)
            record_idx, total_idx = self._match(records, totals)
            records = _take(records, record_idx)
            senders = senders[record_idx]

        needs_response = self.wanted(_take(totals, total_idx), records)
        responses = _take(
            {name: totals[name] for name in columns}, total_idx[needs_response]
        )
        return self._pack(responses, senders[needs_response], _get_receiver(requests))

    def read(self, rows: pa.Table) -> Records:
        """Deserialize request or response messages into records."""
        return {
            name: flatten(rows[name], self.fields[name])[0]
            for name in rows.column_names[2:]
        }

    def _combine(self, records: Records) -> tuple[Records, np.ndarray]:
        """Return one total per key, sorted by key, and each record's index into the totals."""
        order, offsets, group_ids = self._sort(records)
        totals = _take(records, order[offsets[:-1]])
        for name, merge in self.merge.items():
            totals[name] = merge.reduceat(records[name][order], offsets[:-1])
        return totals, group_ids

    def _match(
        self, records: Records, totals: Records
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``find_key_indices``, but on all key columns: a relay's keys share leading bits."""
        combined = {
            name: np.concatenate([records[name], totals[name]]) for name in self.fields
        }
        record_group_ids, total_group_ids = np.split(
            self._sort(combined)[2], [len(records["key"])]
        )
        return find_key_indices({"key": total_group_ids}, record_group_ids)

    def _sort(self, records: Records) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sort order by key, the group offsets in it, and each record's group id."""
        key_columns = [records[name] for name in self.fields if name not in self.merge]
        order = (
            np.lexsort(key_columns[::-1])
            if len(key_columns) > 1
            else np.argsort(key_columns[0])
        )
        offsets = run_offsets(*[column[order] for column in key_columns])
        group_ids = np.empty_like(order)
        group_ids[order] = lengths_to_row_indices(np.diff(offsets))
        return order, offsets, group_ids

    def _pack(self, records: Records, receivers: np.ndarray, sender: int) -> pa.Table:
        offsets = run_offsets(receivers)
        receiver_ids = receivers[offsets[:-1]].astype(np.int32)
        columns = {
            name: build_binary_array(
                column.astype(self.fields[name], copy=False), offsets
            )
            for name, column in records.items()
        }
        senders = np.full_like(receiver_ids, sender)
        return pa.table({"receiver": receiver_ids, "sender": senders, **columns})


@dataclass(frozen=True)
class AggregationResults:
    """The checkpointed responses of a keyed aggregation, keyed by receiving shard."""

    tally: KeyedAggregation
    rows: DataFrame


@dataclass(frozen=True)
class ShardedCorpus:
    """Rows of ``doc_id``, non-null ``text`` and a deterministic, content-based ``shard`` id."""

    rows: DataFrame
    n_documents: int
    n_shards: int

    @classmethod
    def of(
        cls, docs: DataFrame, id_col: str, text_col: str, shard_bytes: int
    ) -> "ShardedCorpus":
        """Measure the corpus and hash-partition it into shards of about ``shard_bytes``."""
        rows = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
        rows = rows.toDF("doc_id", "text").withColumn(
            "lot", F.xxhash64("doc_id", "text")
        )
        row_bytes = F.octet_length("text").cast("long") + BYTES_PER_ROW
        key_stats = rows.groupBy("lot").agg(
            F.count("*").alias("rows"), F.sum(row_bytes).alias("size")
        )
        is_hot_key = (F.col("rows") > 1) & (F.col("size") > shard_bytes)
        totals = [F.zeroifnull(F.sum(name)) for name in ("rows", "size")]
        n_documents, total_bytes, n_hot_keys = key_stats.agg(
            *totals, F.count_if(is_hot_key)
        ).first()
        if n_hot_keys:
            rows = _salt_duplicate_rows(
                rows, checkpoint_and_free_shuffles(key_stats.filter(is_hot_key))
            )

        n_shards = max(
            math.ceil(total_bytes / shard_bytes),
            min(FEW_SHARDS, total_bytes // SMALL_SHARD_BYTES),
            1,
        )
        shard = F.pmod("lot", F.lit(n_shards)).cast("int")
        return cls(
            rows.select("doc_id", "text", shard.alias("shard")), n_documents, n_shards
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        results: AggregationResults | None = None,
    ) -> DataFrame:
        """Run ``func(shard)`` on every shard, or ``func(shard, totals)`` if given ``results``."""
        shards = self.rows.groupBy("shard")
        if results is None:
            return shards.applyInArrow(lambda shard: func(shard), schema)
        aggregation = results.tally
        cogrouped = shards.cogroup(results.rows.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda shard, responses: func(shard, aggregation.read(responses)), schema
        )

    def consult(
        self,
        aggregation: KeyedAggregation,
        emit_records: Callable[..., Records],
        results: AggregationResults | None = None,
    ) -> AggregationResults:
        """Run ``emit_records`` on each shard and aggregate the records across the whole corpus."""
        first_hop, *remaining_hops = plan_hops(self.n_shards, FAN_OUT)

        def build_requests(shard: pa.Table, *totals: Records) -> pa.Table:
            return aggregation.report(
                emit_records(shard, *totals), shard["shard"][0].as_py(), first_hop
            )

        requests = self.apply(
            build_requests, _message_schema(aggregation.fields), results
        )
        return AggregationResults(
            aggregation,
            _aggregate_over_hops(
                aggregation, requests, remaining_hops, aggregation.reply
            ),
        )


def find_key_indices(
    totals: Records, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in ``totals``, and their indices in ``totals``."""
    total_idx = pc.index_in(keys, pa.array(totals["key"])).fill_null(-1).to_numpy()
    key_idx = np.flatnonzero(total_idx >= 0)
    return key_idx, total_idx[key_idx]


def _salt_duplicate_rows(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the partition hash (``lot``) of rows whose duplicates would overflow a shard.

    The duplicates are identical, so they are counted and regenerated with a copy number as salt.
    """
    joined = lookup_join(rows, hot_keys, ["lot"])
    duplicate_counts = checkpoint_and_free_shuffles(
        joined.filter("size IS NOT NULL").groupBy("doc_id", "text").count()
    )
    run_starts = F.sequence(F.lit(1), "count", F.lit(COPIES_PER_RUN))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = duplicate_counts.withColumn("first", F.explode(run_starts)).repartition(
        n_partitions, "text", "first"
    )
    salts = F.sequence("first", F.least(F.col("first") + COPIES_PER_RUN - 1, "count"))
    copies = runs.withColumn("copy", F.explode(salts))
    salted = copies.select(
        "doc_id", "text", F.xxhash64("doc_id", "text", "copy").alias("lot")
    )
    return joined.filter("size IS NULL").select(salted.columns).union(salted)


def _aggregate_over_hops(
    aggregation: KeyedAggregation,
    requests: DataFrame,
    remaining_hops: Sequence[Hop],
    columns: Sequence[str],
) -> DataFrame:
    """Route requests through the remaining hops and checkpoint the responses."""
    schema = _message_schema(columns)
    if not remaining_hops:
        ranges = requests.groupBy("receiver")
        return checkpoint_and_free_shuffles(
            ranges.applyInArrow(
                lambda group: aggregation.answer(group, columns), schema
            )
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        return aggregation.report(
            aggregation.read(group), _get_receiver(group), remaining_hops[0]
        )

    relays = checkpoint_and_free_shuffles(requests).groupBy("receiver")
    combined = relays.applyInArrow(
        forward_requests, _message_schema(aggregation.fields)
    )
    totals = _aggregate_over_hops(
        aggregation, combined, remaining_hops[1:], list(aggregation.fields)
    )
    cogrouped = relays.cogroup(totals.groupBy("receiver"))
    return checkpoint_and_free_shuffles(
        cogrouped.applyInArrow(
            lambda group, responses: aggregation.answer(group, columns, responses),
            schema,
        )
    )


def _take(records: Records, indices: np.ndarray) -> Records:
    return {name: column[indices] for name, column in records.items()}


def _get_receiver(messages: pa.Table) -> int:
    return messages["receiver"][0].as_py()


def _message_schema(columns: Iterable[str]) -> str:
    return ", ".join(
        ["receiver int", "sender int", *(f"{name} binary" for name in columns)]
    )
