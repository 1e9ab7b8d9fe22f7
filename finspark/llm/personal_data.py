"""Personal data in documents: known forms, and identifiers found by their context.

Patterns of characters find e-mail addresses, IP addresses, payment cards and
phone numbers. These seed a bootstrap: the two words before each of them are a
lexical pattern, and patterns also precede other tokens with digits in them. In
the graph of patterns and instances, a pattern is as reliable as the instances
that it precedes, and an instance as its patterns; Spark scores both in turn.
Tokens after a pattern of high confidence are identifiers too, whatever their
form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.sources.files import new_run_dir

#: Forms by kind, in the order in which spans with the same start are listed.
#: Possessive and anchored by \\G, they match what the plain forms match, but in
#: linear time and without recursion on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "identifier")
#: Tokens of six characters or more with a digit.
TOKEN = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,}+"
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    doubled = F.translate(turned, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(
        i % 2 == 1, F.substring(turned, i, F.lit(1))).otherwise(F.substring(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits_of(value)).between(12, 19), passes_luhn(digits_of(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(value)).between(9, 15)
    return F.lit(True)


def base_spans(text: str, kind: str, form: str) -> Column:
    """Valid spans of a form whose matches are in the column named for its kind."""
    return F.filter(located(text, kind, form, KINDS.index(kind)), lambda s: is_valid(kind, s["value"]))


def matches(text: str, form: str) -> Column:
    return F.regexp_extract_all(text, F.lit(form), F.lit(0))


def located(text: str, values: str, form: str, kind: int) -> Column:
    """Spans of the matches ``values``, in code points: what stands between them is
    the text split at the same form."""
    between = F.split(text, form, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(values) > 0, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def words_before(text: str, span: Column) -> Column:
    """The two words before a span, in lower case; empty at the start of a text."""
    near = F.substring(text, F.greatest(F.lit(1), span["start"] - 59), F.least(F.lit(60), span["start"]))
    return F.lower(F.regexp_extract(near, r"(\S+\s+\S+)\s*$", 1))


def scanned(docs: DataFrame) -> DataFrame:
    """``base`` spans of each row and ``tokens`` that overlap none of them, each with
    the words before it."""
    forms = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    found = docs.select("*", *(matches("text", form).alias(kind) for kind, form in forms.items()), matches("text", TOKEN).alias("token"))
    spans = found.select("row", "kept", "text", F.array_sort(F.concat(
        *(base_spans("text", kind, form) for kind, form in forms.items()))).alias("base"), located("text", "token", TOKEN, 4).alias("tokens"))
    free = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = spans.select("row", "kept", "text", "base", free.alias("tokens"))
    return spans.select("row", "kept", *(
        F.transform(x, lambda s: s.withField("before", words_before("text", s))).alias(x) for x in ("base", "tokens")))


def reliable_patterns(edges: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Patterns of high confidence from distinct ``edges`` (pattern, instance, seed).

    A pattern's confidence is the mean score of its instances, with one more of
    score 0; a seed scores 1 and another instance as its best pattern. A pattern
    needs ``support`` known instances: seeds, or instances that reached
    ``confidence`` in an earlier round. So what one pattern finds can induce the next."""
    scores = edges.groupBy("instance").agg(F.max(F.col("seed").cast("double")).alias("score"))
    seeds = scores
    for turn in range(rounds):
        patterns = (edges.join(scores, "instance").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count_if(F.col("score") >= confidence).alias("known"))
                    .where(F.col("known") >= support))
        if turn < rounds - 1:
            reached = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("confidence").alias("reached"))
            scores = seeds.join(reached, "instance", "left").select("instance", F.greatest("score", F.coalesce("reached", F.lit(0.0))).alias("score"))
    return patterns.where(F.col("confidence") >= confidence).select("pattern")


def personal_data(docs: DataFrame, rounds: int = 3, confidence: float = 0.7, support: int = 3, text_col: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``kept``, a struct of the columns ``keep``, and ``spans`` of every row: an array
    of (start, kind, end, value), sorted, in code points with the end exclusive;
    ``kind`` is a place in KINDS.

    Identifiers found by context need a pattern that at least ``support`` distinct
    known forms or identifiers share, with at least ``confidence`` after ``rounds``
    rounds of scoring.
    Null and empty texts have no spans, and repeated rows stay."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "personal-data")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), F.coalesce(text_col, F.lit("")).alias("text"))
    scanned(rows).write.parquet(f"{folder}/scanned")
    found = spark.read.parquet(f"{folder}/scanned")
    seen = (found.select(F.explode("base").alias("s"), F.lit(True).alias("seed"))
            .union(found.select(F.explode("tokens").alias("s"), F.lit(False))).where("s.before != ''"))
    seen.select(F.xxhash64("s.before").alias("pattern"), F.xxhash64("s.value").alias("instance"), "seed").distinct().write.parquet(f"{folder}/edges")
    patterns = reliable_patterns(spark.read.parquet(f"{folder}/edges"), rounds, confidence, support)
    added = (found.select("row", F.explode("tokens").alias("s")).withColumn("pattern", F.xxhash64("s.before")).where("s.before != ''")
             .join(patterns, "pattern").groupBy("row").agg(F.collect_list(F.col("s").dropFields("before")).alias("added")))
    base = F.transform("base", lambda s: s.dropFields("before"))
    every = F.array_sort(F.concat(base, F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    open_rows = found.where(F.size("tokens") > 0).join(added, "row", "left").select("kept", every.alias("spans"))
    return found.where(F.size("tokens") == 0).select("kept", base.alias("spans")).union(open_rows)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets. Of spans
    that overlap, the first is replaced and the others' further characters go."""
    names, start = F.array(*map(F.lit, KINDS)), F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), F.get(names, span["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], gap, mark).alias("text"))

    done = F.aggregate(spans, start, replace, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
