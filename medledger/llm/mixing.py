"""Mix the sources of a corpus to target weights in fixed-length blocks.

The words of each source are packed into blocks of equal length, in an order that hashes decide. The
mix is a row of slots, cut into output shards. How many slots of a shard each source gets is drawn at random:
a multinomial draw, given that each source ends up with exactly its share of all slots. The sources'
slots are then numbered shard by shard, and a pseudorandom permutation, one per source and pass, maps these numbers
to the source's blocks, so no block comes again before all others have been taken. Slots and blocks then
meet in a join on the block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.llm.rows import whole_rows
from medledger.llm.running import with_running_totals
from medledger.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
SLOTS_PER_TASK = 25 * SHARD_SLOTS
ROUNDS = 12


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, one per combination of ``keys`` (swap or not).

    Each round pairs every index with a partner and swaps the two if the hash of the larger one says so.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *keys), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, partner), *keys) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` in words.

    Sources in order of their code points, null last, have the ``weights`` in turn and divide ``share``
    times all words. No target exceeds ``most`` times its source; what is over goes to the others by
    weight. Sources are sorted by how soon they fill up: the full ones get their most, the rest
    one common amount per weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))).withColumn("room", most * F.col("source_size"))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    total = share * F.sum("source_size").over(Window.partitionBy())
    before = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # the amount per weight if this source and all that fill up later share what the earlier ones leave
    level = weighted.withColumn("level", (total - before) / waiting)
    is_open = F.col("level") * F.col("weight") <= F.col("room")
    common = F.coalesce(F.min(F.when(is_open, F.struct((F.col("room") / F.col("weight")).alias("full_at"), F.col("level").alias("level")))).over(Window.partitionBy())["level"], F.lit(float("inf")))
    return level.select("source", "source_size", F.least("room", common * F.col("weight")).alias("target"))


def packed_documents(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each row's place in its source: ``size`` in words, ``start`` (words before it) and ``position`` (rows before it)."""
    words = F.size(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))).cast("long")
    sizes = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{source}`").alias("source"), F.xxhash64(text).alias("content"), words.alias("size")).checkpoint()
    spread = F.xxhash64("id", "content")
    return with_running_totals(sizes, ["source"], spread, [spread, F.col("id"), F.col("size")], {"start": F.col("size"), "position": F.lit(1)}).checkpoint()


def mix_plan(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``targets`` with each source's ``number``, its ``blocks``, its ``slots`` and the slots before them (``first_slot``)."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - passes * F.col("source_size")) / block_words)
    slots = F.when(F.col("source_size") > 0, passes * F.col("blocks") + F.least(rest, F.col("blocks"))).otherwise(0).cast("long")
    by_source = Window.orderBy(F.asc_nulls_last("source"))
    before = F.sum("slots").over(by_source.rowsBetween(Window.unboundedPreceding, -1))
    return (targets.withColumn("blocks", blocks).withColumn("slots", slots)
            .withColumns({"number": F.row_number().over(by_source), "first_slot": F.coalesce(before, F.lit(0))}))


def drawn_shards(plan: DataFrame, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The draw: how many ``slots`` of each output ``shard`` every source gets, with the source's ``number`` and ``blocks``."""
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    ranges = plan.where("slots > 0").select("number", "blocks", "slots", "first_slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(shard_slots).cast("long"))).alias("begin"))
    tasks = -(-total // SLOTS_PER_TASK) or 1
    turns = ranges.repartition(tasks, "number", "begin").select("*", F.explode(F.sequence("begin", F.least(F.col("begin") + shard_slots, F.col("slots")) - 1)).alias("turn"))
    slot = permuted(F.col("first_slot") + F.col("turn"), F.lit(max(total, 1)).cast("long"), F.lit(seed))
    return turns.select("number", "blocks", F.floor(slot / shard_slots).alias("shard")).groupBy("number", "blocks", "shard").agg(F.count("*").alias("slots"))


def mixed_slots(plan: DataFrame, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix: one row per slot with its ``shard``, the ``number`` of its source and the ``block`` it takes."""
    drawn = drawn_shards(plan, seed, shard_slots).checkpoint()
    drawn = drawn.withColumnRenamed("slots", "drawn")
    numbered = with_running_totals(drawn, ["number"], F.xxhash64("shard"), [F.col("shard")], {"first_turn": F.col("drawn")})
    tasks = -(-drawn.agg(F.coalesce(F.sum("drawn"), F.lit(0))).first()[0] // SLOTS_PER_TASK) or 1
    turns = numbered.repartition(tasks, "number", "shard").select("number", "blocks", "shard", F.explode(F.sequence("first_turn", F.col("first_turn") + F.col("drawn") - 1)).alias("turn"))
    block = permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.col("number"), F.floor(F.col("turn") / F.col("blocks")), F.lit(seed))
    return turns.select("number", "shard", block.alias("block"))


def mixed_pieces(packed: DataFrame, plan: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``packed`` rows cut at the borders of blocks: ``block`` and ``words``, with the columns of their source in ``plan``."""
    last = F.greatest(F.col("start") + F.col("size") - 1, F.col("start"))
    rows = packed.join(plan.withColumnRenamed("source", "own_source"), F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")
    cut = rows.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last / block_words))))
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.withColumn("words", ends - F.greatest("start", F.col("block") * block_words))


def mix_sources(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, block_words: int = BLOCK_WORDS,
                shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """What the mix takes of each row: ``key``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and its shards.

    Sizes are words. ``taken`` counts the words in taken blocks, repeats included, and ``copies`` how often
    the block with the row's first word is taken. ``first_shard`` and ``last_shard`` are the lowest and highest output
    shard that got words of the row, null if none did. A source comes within a block of its target, and no
    row is taken more than twice. Null and empty texts have no words; a null source is a source of its
    own. The same rows and ``seed`` give the same mix; an empty table gives an empty one.
    """
    work_root(df.sparkSession)
    packed = packed_documents(df, key, text, source)
    plan = mix_plan(source_targets(packed), block_words).checkpoint()
    # Spark can't foresee how many slots a source has, and would take the table for one small enough to broadcast
    times = mixed_slots(plan, seed, shard_slots).groupBy("number", "block").agg(F.count("*").alias("times"), F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")).hint("merge")
    pieces = mixed_pieces(packed, plan, block_words).join(times, ["number", "block"], "left")
    times, has_words = F.coalesce("times", F.lit(0)), F.col("words") > 0
    first = F.col("block") == F.floor(F.col("start") / block_words)
    return (pieces.groupBy("number", "position", "id", "content", "size", "source_size", "target")
            .agg(F.sum(F.col("words") * times).alias("taken"), F.max(F.when(first, times)).alias("copies"),
                 F.min(F.when(has_words, F.col("first_shard"))).alias("first_shard"), F.max(F.when(has_words, F.col("last_shard"))).alias("last_shard"))
            .select(F.col("id").alias(key), "size", "source_size", "target", "taken", "copies", "first_shard", "last_shard", "content"))


def mixed_documents(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, whole: none, one or two of each.

    A row counts as taken with the block that holds its first word, and a null or empty text with the block where it
    stands. Rows with equal key and text are taken equally often. An empty table gives an empty one.
    """
    mix = mix_sources(df, key, text, source, seed).groupBy(F.col(key).alias("id"), "content").agg(F.max("copies").alias("copies"))
    rows = whole_rows(df, key, text)
    taken = rows.join(mix.where("copies > 0").select(F.col("id").alias("taken_id"), F.col("content").alias("taken_content"), "copies"), F.col("id").eqNullSafe(F.col("taken_id")) & (F.col("content") == F.col("taken_content")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
