"""Candidate search as a blocked equi-join between agents and registry records.

Agents and records meet only when they share a surname block key (the last
folded word of the surname).  Common surnames make blocks large: a block with
more than ``pairs_per_task`` pairs is cut on both sides, and every part of its
agents meets every part of its records, so a task joins a part of the block.

An agent's best few candidates need no list of all pairs.  Records that share
the same words with an agent rank alike but for their id, so only the lowest ids
under each set of words can be among the best (``sliced``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.names import block_key, tokens

# Pairs one join task should produce at most before a block is salted.
DEFAULT_PAIRS_PER_TASK = 2_000_000
# Records of one block that a task holds at most while it ranks them.
DEFAULT_RECORDS_PER_TASK = 250_000


def agent_keys(kept_agents: DataFrame) -> DataFrame:
    """Blocking view of kept agents: ``agent_id, searched_name, block_key, tokens``.

    Agents without a key (no word left in the folded surname) never join.
    """
    return kept_agents.select(
        "agent_id",
        "searched_name",
        block_key(F.col("last_name")).alias("block_key"),
        F.array_distinct(tokens(F.col("searched_name"))).alias("tokens"),
    ).where(F.col("block_key").isNotNull())


def record_keys(records_with_variants: DataFrame) -> DataFrame:
    """Blocking view of records: ``orcid_id, block_key, tokens``.

    ``tokens`` are the distinct folded words of all of a record's variants.
    """
    words = F.array_distinct(
        F.flatten(F.transform(F.col("variants"), lambda v: F.coalesce(tokens(v["name"]), F.array().cast("array<string>"))))
    )
    return records_with_variants.select(
        "orcid_id", block_key(F.col("family_names")).alias("block_key"), words.alias("tokens")
    ).where(F.col("block_key").isNotNull())


def block_sizes(agents: DataFrame, records: DataFrame) -> DataFrame:
    """``block_key, agents, records, pairs`` for keys present on both sides.

    Both counts are partially aggregated before the shuffle, so a hot key
    costs one row per map task.
    """
    a = agents.groupBy("block_key").agg(F.count(F.lit(1)).alias("agents"))
    r = records.groupBy("block_key").agg(F.count(F.lit(1)).alias("records"))
    return a.join(r, "block_key").withColumn("pairs", F.col("agents") * F.col("records"))


def salted_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread: tuple[str, str],
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``keys``, cutting hot keys on both sides.

    The rows of a hot key are dealt by a hash of ``spread`` into parts, as many
    on each side as make both sides' parts about equally large.  A row is copied
    once for each part of the other side, so copies grow with the square root of
    the key's pairs over ``pairs_per_task``.  Every pair is produced once.
    """
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl")).join(
        right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr")), keys
    )
    tasks = F.ceil(F.col("_nl") * F.col("_nr") / F.lit(pairs_per_task))
    parts = F.least(F.col("_nl"), F.ceil(F.sqrt(tasks * F.col("_nl") / F.col("_nr"))))
    hot = sizes.where(tasks > 1).withColumn("_ln", parts.cast("int"))
    hot = hot.withColumn("_rn", F.least(F.col("_nr"), F.ceil(tasks / F.col("_ln"))).cast("int")).select(*keys, "_ln", "_rn")

    def dealt(df: DataFrame, own: str, other: str, by: str) -> DataFrame:
        df = df.join(hot, keys, "left")
        part = F.pmod(F.xxhash64(by), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)
        names = ["_lpart", "_rpart"] if own == "_ln" else ["_rpart", "_lpart"]
        return df.withColumn(names[0], part).withColumn(names[1], F.explode(copies)).drop("_ln", "_rn")

    both = [*keys, "_lpart", "_rpart"]
    # A fixed number of partitions: the rows are few but their pairs many, so Spark would put them into too few tasks.
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = dealt(left, "_ln", "_rn", spread[0]).repartition(n, *both)
    return left.join(dealt(right, "_rn", "_ln", spread[1]).repartition(n, *both), both).drop("_lpart", "_rpart")


def blocked_pairs(agents: DataFrame, records: DataFrame, pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """All (agent, record) pairs with equal block keys, with ``relevance``.

    Output: ``agent_id, orcid_id, relevance, block_key``.  Rows stay narrow
    because this is the one table that grows with agents times records.
    """
    a = agents.select("agent_id", "block_key", F.col("tokens").alias("agent_tokens"))
    r = records.select("orcid_id", "block_key", F.col("tokens").alias("record_tokens"))
    pairs = salted_pairs(a, r, ["block_key"], ("agent_id", "orcid_id"), pairs_per_task)
    relevance = F.size(F.array_intersect("agent_tokens", "record_tokens")).cast("int")
    return pairs.select("agent_id", "orcid_id", relevance.alias("relevance"), "block_key")


def ranked_pairs(
    agents: DataFrame,
    records: DataFrame,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    records_per_task: int = DEFAULT_RECORDS_PER_TASK,
) -> DataFrame:
    """All (agent, record) pairs with equal block keys, ranked 1, 2, ... for each
    agent by relevance, then registry id: ``agent_id, orcid_id, relevance, rank``.

    Agents and records are shuffled, their pairs never are: a task holds a block's
    records in the order of their ids, and ranks them for one agent after another.
    The agents of a hot block are dealt to several tasks, each with a copy of the
    records; copies grow with the square root of the block's pairs over
    ``pairs_per_task``.  A block of more than ``records_per_task`` records is cut;
    the relevances in all of its parts are counted first, as ranks depend on them.
    """
    by_id = Window.partitionBy("block_key").orderBy("orcid_id")
    part = F.floor((F.row_number().over(by_id) - 1) / records_per_task).cast("int")
    records = records.select("block_key", part.alias("part"), "orcid_id", "tokens")
    sizes = records.groupBy("block_key", "part").agg(F.count(F.lit(1)).alias("_nr"))
    sizes = sizes.join(agents.groupBy("block_key").agg(F.count(F.lit(1)).alias("_na")), "block_key")
    shares = F.ceil(F.sqrt(F.col("_na") * F.col("_nr") / F.lit(pairs_per_task))).cast("int")
    sizes = sizes.select("block_key", "part", shares.alias("shares"))

    agents = agents.select("block_key", "agent_id", "tokens").join(sizes, "block_key")
    agents = agents.withColumn("share", F.pmod(F.xxhash64("agent_id"), "shares").cast("int"))
    records = records.join(sizes, ["block_key", "part"]).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    agents = agents.withColumn("before", F.lit(None).cast("array<bigint>"))

    cut = sizes.where("part > 0").select("block_key").distinct()
    if not cut.isEmpty():
        counts = _in_blocks(
            agents.join(cut, "block_key", "left_semi"),
            records.join(cut, "block_key", "left_semi"),
            _relevance_counts,
            "agent_id long, part int, counts array<bigint>",
        ).select("agent_id", "part", F.posexplode("counts").alias("relevance", "n"))
        best_first = Window.partitionBy("agent_id").orderBy(F.col("relevance").desc(), "part")
        counts = counts.withColumn("n", F.sum("n").over(best_first) - F.col("n"))
        before = F.transform(F.array_sort(F.collect_list(F.struct("relevance", "n"))), lambda c: c["n"])
        before = counts.groupBy("agent_id", "part").agg(before.alias("before"))
        agents = agents.drop("before").join(before, ["agent_id", "part"], "left")
    return _in_blocks(agents, records, _ranks, "agent_id long, orcid_id string, relevance int, rank int")


def _in_blocks(agents: DataFrame, records: DataFrame, read, schema: str) -> DataFrame:
    """``read`` over the rows of every share of a block: its records by id, then its agents."""
    place = ["block_key", "part", "share"]
    rows = records.select(*place, F.lit(None).cast("bigint").alias("agent_id"), "orcid_id", "tokens", F.lit(None).cast("array<bigint>").alias("before"), F.lit(0).alias("side"))
    rows = rows.union(agents.select(*place, "agent_id", F.lit(None).cast("string"), "tokens", "before", F.lit(1)))
    # A fixed number of partitions: the rows are few but their pairs many, so Spark would put them into too few tasks.
    n = int(agents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, *place).sortWithinPartitions(*place, "side", "orcid_id").mapInArrow(read, schema)


def _relevances(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``agent_id, part, before``, the ids of the records in the agent's share and their relevances."""
    place = None
    for batch in batches:
        for key, part, share, agent, orcid, words, before, side in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, part, share) != place:
                place, ids, having = (key, part, share), [], defaultdict(list)
            if side == 0:
                for word in words:
                    having[word].append(len(ids))
                ids.append(orcid)
                continue
            if isinstance(ids, list):
                ids, having = pa.array(ids, pa.string()), {word: np.array(at) for word, at in having.items()}
            relevance = np.zeros(len(ids), np.int32)
            for word in words:
                if word in having:
                    relevance[having[word]] += 1
            yield agent, part, before, ids, relevance


def _relevance_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many records of a part have relevance 0, 1, ... for an agent."""
    rows = ((agent, part, np.bincount(relevance)) for agent, part, _, _, relevance in _relevances(batches))
    while some := list(islice(rows, 10_000)):
        agent, part, counts = zip(*some)
        yield pa.record_batch([pa.array(agent, pa.int64()), pa.array(part, pa.int32()), pa.array(counts, pa.list_(pa.int64()))], ["agent_id", "part", "counts"])


def _ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of a share with its rank; ``before`` counts the pairs ahead of each relevance where a block is cut."""

    def joined(rows: list[tuple]) -> pa.RecordBatch:
        agent, ids, relevance, rank = zip(*rows)
        agent = np.repeat(np.array(agent, np.int64), [len(i) for i in ids])
        return pa.record_batch(
            [pa.array(agent), pa.concat_arrays(ids), pa.array(np.concatenate(relevance)), pa.array(np.concatenate(rank))],
            ["agent_id", "orcid_id", "relevance", "rank"],
        )

    rows, size = [], 0
    for agent, _, before, ids, relevance in _relevances(batches):
        rank, ahead = np.empty(len(ids), np.int32), 0
        for level in range(relevance.max(), -1, -1):
            same = np.flatnonzero(relevance == level)
            first = 1 + (before[level] if before else ahead)
            rank[same] = np.arange(first, first + len(same))
            ahead += len(same)
        rows.append((agent, ids, relevance, rank))
        size += len(ids)
        if size >= 50_000:
            yield joined(rows)
            rows, size = [], 0
    if rows:
        yield joined(rows)


def word_sets(words: Column) -> Column:
    """Every set of ``words`` (sorted, without spaces) as one string, the empty set included."""
    return F.aggregate(
        words,
        F.array(F.lit("")),
        lambda sets, word: F.concat(sets, F.transform(sets, lambda s: F.concat(s, word, F.lit(" ")))),
    )


def sliced(
    agents: DataFrame,
    records: DataFrame,
    start: int = 0,
    rows: int = 6,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    most_words: int = 10,
) -> DataFrame:
    """Ranks ``start + 1`` to ``start + rows`` of each agent, as a search
    service's start and rows parameters return them.

    Of the records with the same set of words, only the first can rank for an agent
    with these words.  So records are listed under every set of their words, each
    list is cut to the window's end, and an agent reads the lists of its own sets: the
    work grows with the names, not with their pairs.  Rows with more than
    ``most_words`` words besides the key have too many sets; they, and agents without
    their key among their words, meet their whole block instead.
    """
    if start < 0 or rows < 1:
        raise ValueError("start must be >= 0 and rows >= 1")
    most = start + rows
    others = F.array_sort(F.array_except("tokens", F.array("block_key")))
    named = F.array_contains("tokens", F.col("block_key"))
    agents = agents.select("agent_id", "block_key", "tokens", others.alias("words"), (named & (F.size(others) <= most_words)).alias("plain"))
    records = records.select(
        "orcid_id", "block_key", "tokens", others.alias("words"), (~named).cast("int").alias("unnamed"), (F.size(others) <= most_words).alias("plain")
    )

    first = Window.partitionBy("block_key", "set").orderBy("unnamed", "orcid_id")
    lists = (
        records.where("plain")
        .select("block_key", F.explode(word_sets(F.col("words"))).alias("set"), "unnamed", "orcid_id")
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= most)
        .groupBy("block_key", "set")
        .agg(F.collect_list(F.struct("unnamed", "orcid_id")).alias("records"))
    )
    # A record also stands under smaller sets than it shares with the agent; its largest one counts.
    shared = F.size(F.split("set", " ")) - 1
    # Spark takes the agents' sets to be as small as the agents and would broadcast them
    # through the driver; the hint has both sides shuffled.
    found = (
        agents.where("plain")
        .select("agent_id", "block_key", F.explode(word_sets(F.col("words"))).alias("set"))
        .join(lists.hint("merge"), ["block_key", "set"])
        .select("agent_id", F.transform("records", lambda r: F.struct((r["unnamed"] - 1 - shared).alias("order"), r["orcid_id"].alias("orcid_id"))).alias("found"))
    )
    if not agents.where("not plain").select("plain").union(records.where("not plain").select("plain")).isEmpty():
        found = found.union(_whole_blocks(agents, records, most, pairs_per_task))

    best = found.groupBy("agent_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    ids = F.slice(F.array_distinct("found.orcid_id"), start + 1, rows)
    relevance = F.element_at(F.filter("found", lambda f: f["orcid_id"] == F.col("orcid_id")), 1)["order"]
    return best.select("agent_id", "found", F.posexplode(ids).alias("_at", "orcid_id")).select(
        "agent_id", "orcid_id", (-relevance).cast("int").alias("relevance"), (F.col("_at") + start + 1).cast("int").alias("rank")
    )


def _whole_blocks(agents: DataFrame, records: DataFrame, most: int, pairs_per_task: int) -> DataFrame:
    """The first ``most`` records of agents in pairs of which one side isn't ``plain``."""
    a = agents.select("agent_id", "block_key", F.col("tokens").alias("agent_tokens"), "plain")
    r = records.select("orcid_id", "block_key", F.col("tokens").alias("record_tokens"), "plain")
    # Agents that aren't plain meet all records, the others only records that aren't.
    r = r.withColumn("plain", F.explode(F.when(F.col("plain"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    pairs = salted_pairs(a, r, ["block_key", "plain"], ("agent_id", "orcid_id"), pairs_per_task)
    pairs = pairs.select("agent_id", (-F.size(F.array_intersect("agent_tokens", "record_tokens"))).alias("order"), "orcid_id")
    first = Window.partitionBy("agent_id").orderBy("order", "orcid_id")
    pairs = pairs.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most)
    return pairs.select("agent_id", F.array(F.struct("order", "orcid_id")).alias("found"))


def candidate_columns(df: DataFrame) -> DataFrame:
    return df.select("agent_id", "orcid_id", "relevance", "rank")


def block_counts(agents: DataFrame, records: DataFrame) -> DataFrame:
    """Agents and records of every block key on either side.

    Ids are unique on both sides, so a plain count is exact and needs no sketch.
    """
    a = agents.groupBy("block_key").agg(F.count("agent_id").cast("double").alias("agents_est"))
    r = records.groupBy("block_key").agg(F.count("orcid_id").cast("double").alias("records_est"))
    return a.join(r, "block_key", "full_outer").select(
        "block_key",
        F.coalesce("agents_est", F.lit(0.0)).alias("agents_est"),
        F.coalesce("records_est", F.lit(0.0)).alias("records_est"),
    )


def pairs_quantiles(sizes: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of pairs per block; q = 1.0 is the exact maximum."""
    agg = sizes.agg(
        F.percentile_approx("pairs", list(qs), accuracy).alias("p"),
        F.max("pairs").alias("mx"),
        F.count(F.lit(1)).alias("blocks"),
    )
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("p")[i].alias("pairs_q")) for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("pairs_q")))
    return agg.select(F.explode(F.array(*rows)).alias("r"), "blocks").select(
        "r.q", F.col("r.pairs_q").cast("bigint").alias("pairs_q"), "blocks"
    )


def top_keys(agents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` block keys with the most agents, ties by key; ``rank`` 1 to k.

    Counting is a partial aggregation and the top k is taken per map task
    before a single small merge.
    """
    counts = agents.groupBy("block_key").agg(F.count(F.lit(1)).alias("agents"))
    top = counts.orderBy(F.col("agents").desc(), F.col("block_key").asc()).limit(k)
    w = Window.orderBy(F.col("agents").desc(), F.col("block_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "block_key", "agents")


def near_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of block keys (``near_key`` of ``left``, ``block_key`` of ``right``) that one change turns into each other.

    A change inserts, deletes or replaces a character or swaps two neighbours.  Keys
    that close are equal once each has lost one character at most, so they meet in an
    index of keys with a character left out, and only such pairs are compared.
    """

    def index(df: DataFrame, name: str) -> DataFrame:
        key = F.col("block_key")
        cuts = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(F.left(key, i - 1), F.substr(key, i + 1)))
        cuts = F.array_distinct(F.concat(F.array(key), cuts))
        return df.select("block_key").distinct().withColumn("_cut", F.explode(cuts)).toDF(name, "_cut")

    a, b = F.col("near_key"), F.col("block_key")
    swap = lambda i: F.concat(F.left(a, i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
    swapped = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swap(i) == b)
    pairs = index(left, "near_key").join(index(right, "block_key"), "_cut").drop("_cut").distinct()
    return pairs.where((a != b) & ((F.levenshtein(a, b, 1) == 1) | swapped))
