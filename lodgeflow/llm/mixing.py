"""Interleaving sources to target weights by Pfair scheduling.

Time is cut into slots of one block of text. Block ``i`` of a source with weight ``w`` is released at slot
``i / w`` and due by slot ``(i + 1) / w``. Each slot goes to the released block that is due first, which keeps
every source within a block of its weight.

So that a long schedule need not be made in one piece, time is also cut into rounds of about ``SLOTS`` slots. By
the end of round ``r`` a source has placed ``r * SLOTS * w`` blocks, rounded, so its rounding errors cancel and
small sources get a slot every few rounds. Sources round up at different fractions, or many alike would all
take their slots in the same round. Rounds are scheduled side by side. With dozens of sources, this rounding can
take the largest one up to two blocks from its weight; the distance doesn't grow with time.

A source that has run out leaves later rounds to the others, in proportion to their weights. Every
document is placed; none is dropped or repeated. Without given weights, a source weighs the square
root of its size, so small sources are seen more often early on.

Documents without a source are a source ``''``. With given weights, so are those of sources without one, with what the
others leave. A null text counts as empty. Order within a source is random but fixed. Ids must be distinct;
an empty table gives no rows. Only ``doc_id``, ``source`` and ``text`` are read, so other columns never clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.order import with_running_total
from lodgeflow.session import stage

#: Slots per round, on which no result depends much; it bounds what one row of the schedule holds.
SLOTS = 512
BLOCK_BYTES = 1 << 16
#: Multiples of it spread evenly between whole numbers, however many there are.
GOLDEN_RATIO = 0.6180339887498949

#: One round's schedule: every slot takes the released block that is due first, or the next to be due if none
#: is released. ``active`` lists the round's sources with the number of their ``blocks`` in it, and when the
#: first one is released, ``since``, and how long each one takes, ``each``, as parts of the round. The round has
#: ``n`` slots, and ``length`` if no source ran out in it.
SCHEDULE = """
aggregate(
  sequence(0, n - 1),
  named_struct('placed', transform(active, a -> 0), 'chosen', cast(array() AS array<int>)),
  (done, slot) -> transform(
    array(
      array_min(
        filter(
          transform(
            active,
            (a, i) -> named_struct(
              'early', (a.since + done.placed[i] * a.each) * length > slot,
              'due', a.since + (done.placed[i] + 1) * a.each,
              'index', i,
              'left', done.placed[i] < a.blocks
            )
          ),
          block -> block.left
        )
      ).index
    ),
    best -> named_struct(
      'placed', transform(done.placed, (count, i) -> IF(i = best, count + 1, count)),
      'chosen', concat(done.chosen, array(best))
    )
  )[0],
  done -> done.chosen
)
"""


def source_weights(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """Each ``source`` with the ``queue`` it is read from and that queue's ``weight``; weights make 1 at most."""
    if weights is None:
        wanted = sizes.withColumn("weight", F.sqrt("bytes"))
        total = wanted.agg(F.sum("weight")).first()[0]
        return wanted.select("source", F.col("source").alias("queue"), F.col("weight") / F.lit(total))
    total = max(1.0, sum(weights.values()))
    shares = {source: weight / total for source, weight in weights.items() if weight > 0 and source}
    named = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.lit(None).cast("map<string,double>")
    own, rest = named[F.col("source")], max(1 / SLOTS, 1 - sum(shares.values()))
    queue = F.when(own.isNotNull(), F.col("source")).otherwise("")
    return sizes.select("source", queue.alias("queue"), F.coalesce(own, F.lit(rest)))


def schedule(sources: DataFrame) -> DataFrame:
    """The ``slot`` of every ``block`` of each ``source``, which has a ``weight`` and a number of ``blocks``."""
    per_round = F.col("weight") * SLOTS
    last = F.ceil((F.col("blocks") + 1) / per_round)
    number = F.row_number().over(Window.orderBy(F.desc("weight"), "source")) - 1  # one row per source
    sources = sources.withColumn("ahead", (0.5 + number * GOLDEN_RATIO) % 1)
    rounds = sources.select("source", "blocks", "ahead", per_round.alias("share"), F.explode(F.sequence(F.lit(1).cast("long"), last)).alias("round"))
    placed = lambda r: F.least(F.floor(r * F.col("share") + F.col("ahead")), F.col("blocks"))
    first = placed(F.col("round") - 1)
    active = F.struct(
        "source",
        first.alias("first"),
        (placed(F.col("round")) - first).alias("blocks"),
        (first / F.col("share") - F.col("round") + 1).alias("since"),
        (1 / F.col("share")).alias("each"),
    )
    made = rounds.select("round", "share", active.alias("active")).groupBy("round").agg(
        F.sort_array(F.collect_list(F.when(F.col("active.blocks") > 0, F.col("active")))).alias("active"),
        F.sum("active.blocks").cast("int").alias("n"),
        F.sum("share").alias("length"),
    )
    made = made.filter("n > 0")
    earlier = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, -1)  # one row for some 512 blocks
    made = made.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).repartition("round")
    chosen = made.select("round", "active", "start", F.posexplode(F.expr(SCHEDULE)).alias("place", "index"))
    nth = F.row_number().over(Window.partitionBy("round", "index").orderBy("place")) - 1
    of = F.col("active")[F.col("index")]
    return chosen.select(of["source"].alias("source"), (of["first"] + nth).alias("block"), (F.col("start") + F.col("place")).alias("slot"))


def mix_sources(spark: SparkSession, documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``bytes``, and each document's place in the mix: ``slot``, then ``offset``."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    given = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), size.cast("long").alias("bytes")
    )
    given = stage(spark, given, "mix_sizes")
    sizes = given.groupBy("source").agg(F.sum("bytes").alias("bytes"))
    known = stage(spark, source_weights(sizes, weights).toDF("of", "queue", "weight"), "mix_weights")
    queues = given.join(known, F.col("source") == F.col("of")).drop("of")
    placed = stage(spark, with_running_total(queues, "queue", "doc_id", F.col("bytes"), "before"), "mix_queues")
    block = F.expr(f"before div {BLOCK_BYTES}")
    sources = placed.groupBy(F.col("queue").alias("source")).agg(F.first("weight").alias("weight"), (F.max(block) + 1).alias("blocks"))
    slots = schedule(sources).toDF("queue", "block", "slot")
    held = placed.withColumn("block", block).join(slots, ["queue", "block"])
    return held.select("doc_id", "source", "bytes", "slot", F.expr(f"before % {BLOCK_BYTES}").alias("offset"))
