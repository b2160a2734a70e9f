"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

HASH_RANGE = 1 << 40


def labelled_texts(df: DataFrame, key: str, text: str, label: str, rows: int, chars: int) -> list[Row]:
    """A sample of whole labelled texts as rows (``t``, ``label``), with at most ``rows`` of each label.

    These are the rows of a label whose ``key`` hashes lowest, so a rare label is not crowded out by a
    common one. All labels together get ``chars`` characters, each an equal share; 100 more count for
    each text, so very many labels or short texts don't outgrow it either. A text longer than a tenth of a
    share is passed over. Rows without text or label are left out. Labels are counted first, so that each task sends on only about its share.
    """
    known = df.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = known.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("n")).collect()
    if not counts:
        return []
    kind = known.select(label).schema[0].dataType
    below = F.create_map(*[x for r in counts for x in (F.lit(r.label).cast(kind), F.lit(int(min(1.0, (1.2 * rows + 50) / r.n) * HASH_RANGE)).cast("long"))])
    place = F.pmod(F.xxhash64(key), F.lit(HASH_RANGE).cast("long"))
    thinned = place < below[F.col(label)]
    # the label may come from a join: sought by place alone, only the sample's texts take part in it
    places = known.where(thinned).select(place.alias("__place")).distinct()
    few = known.join(F.broadcast(places), place == F.col("__place"), "left_semi").where(thinned)
    share = chars // len(counts)
    by_place = Window.partitionBy("label").orderBy("place", "k", "t")
    ranked = (few.select(place.alias("place"), F.col(key).alias("k"), F.col(label).alias("label"), F.col(text).alias("t"), (F.length(text) + 100).alias("size")).where(F.col("size") <= max(share // 10, 200))
              .withColumns({"number": F.row_number().over(by_place), "used": F.sum("size").over(by_place.rowsBetween(Window.unboundedPreceding, 0))}))
    sample = ranked.where((F.col("number") <= rows) & (F.col("used") <= share)).select("place", "t", "label").collect()
    return sorted(sample, key=lambda r: (r.place, r.t, str(r.label)))
