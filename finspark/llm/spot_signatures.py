"""Document fingerprints from spot signatures.

Common words are anchors. The content words that follow an anchor, passing over
other common words, form a signature, so layout and navigation without running
prose leave few. A fingerprint is the set of a text's signatures. Two of them are
compared by Jaccard similarity, and only if the classes of set length that they
fall into allow the least similarity asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most common words of English, German, French and Spanish.
ANCHORS = tuple(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf auch das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans des du elle en et il la le les par pas pour que qui sur un une "
    "al con de del el es las lo los no para por se su una y".split())
CHAIN = 2
#: Rows that are ordered together, about, when documents are put in order.
RUN_ROWS = 4_000


def stretches(text: str) -> Column:
    """Runs of content words between anchors, and before the first."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(*ANCHORS), "#").otherwise(w)), " ")
    return F.split(F.trim(marked), r" ?#[# ]*")


def spot_signatures(runs: str) -> Column:
    """Distinct signatures, as 32-bit hashes, from a column of ``stretches``. The start
    of a text is an anchor too, so every text with a content word has one."""
    after = F.transform(runs, lambda s, i: F.when(s != "", F.substring_index(
        F.concat_ws(" ", s, F.get(runs, i + 1), F.get(runs, i + 2)), " ", CHAIN)))
    return F.array_distinct(F.transform(F.array_compact(after), lambda chain: F.hash(chain)))


def length_class(signatures: str | Column, least: float) -> Column:
    """Sets whose classes differ by more than one are less alike than ``least``."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / F.log(F.lit(1 / least)))


def likeness(left: str, right: str, least: float) -> Column:
    """Jaccard similarity of two signature sets, 0 where lengths show that it is
    below ``least``. Two empty sets are alike."""
    shared, total = F.size(F.array_intersect(left, right)), F.size(left) + F.size(right)
    near = F.abs(length_class(left, least) - length_class(right, least)) <= 1
    return F.when(total == 0, 1.0).when(near, shared / (total - shared)).otherwise(0.0)


def in_runs(docs: DataFrame) -> DataFrame:
    """Adds ``run``, a number that rises with ``doc_id`` and is shared by neighbouring
    rows, and after each run a copy of the next one's first row with
    ``extra`` set, so that rows can look one ahead within their run."""
    ids = docs.agg(F.count("*").alias("n"), F.percentile_approx("doc_id", [i / 256 for i in range(257)], 10_000).alias("cuts")).first()
    cuts = sorted(set(ids["cuts"] or [0]))
    # Runs between two cuts, of equal width. With at most 256 of them there are at most
    # 65,792 runs, so the table of their first rows can be broadcast.
    each = min(256, max(1, ids["n"] // (RUN_ROWS * len(cuts))))
    lows, place = F.array(*map(F.lit, cuts)), F.col("place")
    low, high = F.get(lows, place), F.coalesce(F.get(lows, place + 1), F.lit(cuts[-1] + 1))
    share = F.least(F.lit(each - 1), F.greatest(F.lit(0), F.floor((F.col("doc_id") - low) / (high - low) * each)))
    step = max(1, len(cuts) * RUN_ROWS // max(ids["n"], 1))  # few rows need fewer runs than there are cuts
    placed = (docs.withColumn("place", F.coalesce(F.size(F.filter(lows, lambda c: c <= F.col("doc_id"))) - 1, F.lit(0)))
              .withColumn("run", F.when(F.lit(each > 1), F.coalesce(place * each + share, F.lit(0))).otherwise(F.floor(place / step)).cast("bigint"))
              .drop("place"))
    firsts = placed.groupBy("run").agg(F.min(F.struct("doc_id")).alias("first"))
    order = Window.orderBy("run")
    before = F.coalesce(F.lag("run").over(order), F.max("run").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select("run", "first.doc_id", before.alias("before"))
    copies = (placed.join(F.broadcast(firsts), (placed["run"] == firsts["run"]) & placed["doc_id"].eqNullSafe(firsts["doc_id"]))
              .select(*(placed[c] for c in docs.columns), firsts["before"].alias("run")))
    return placed.withColumn("extra", F.lit(False)).unionByName(copies.withColumn("extra", F.lit(True)))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next id; after the last
    id comes the first. Rows that share an id are ordered by text."""
    ahead = Window.partitionBy("run").orderBy("extra", "doc_id", "text")
    return (in_runs(docs.select("doc_id", "text")).withColumn("next_text", F.lead("text").over(ahead))
            .where(~F.col("extra")).select("doc_id", "text", "next_text"))


def fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Adds the signature set of text columns: ``texts`` has the new column's name
    and the text's. Null texts get a null set and texts without words an empty one."""
    cut = rows.withColumns({name: stretches(column) for name, column in texts.items()})
    return cut.withColumns({name: spot_signatures(name) for name in texts})


def fingerprint_text(signatures: str) -> Column:
    """A set as text, equal for equal texts."""
    return F.array_join(F.col(signatures).cast("array<string>"), " ")
