"""Personal data in texts: fixed forms, and what stands where such data usually stand.

Addresses, card and phone numbers are found by their form. They are the seeds: the one and
the two words before them make patterns, such as ``tel:`` and ``my tel:``. Patterns and the
values that follow them form a graph, on which confidence is passed on in turns. A value is as
good as its patterns together suggest; a pattern is as good as the mean of its values, each
judged by its *other* patterns alone, so that no pattern proves itself. Values found in one
round count like seeds in the next and so lead to new patterns. Values of another form that
follow a trusted pattern are reported too, under the kind that the pattern mostly comes before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored

#: Kinds in the order of reports. Possessive repeats match the same and need no stack; an address
#: begins where its run of allowed characters does, or right after the match before it.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_GROUP = r"[^\s0-9]*+[0-9]\S*+"
#: Other words that hold a digit; they may be identifiers in a form not listed. Those with single spaces
#: between them are one, up to a punctuation mark.
OTHER = rf"(?<!\S){_GROUP}(?:(?<![,;:.!?])\x20{_GROUP})*+"
#: A character without which a form cannot match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
ROUNDS = 4
#: A pattern is trusted with so many distinct values that are known or themselves trusted, and this confidence.
SEEDS, TRUST = 3, 0.8
#: Longer words make no pattern.
LONGEST = 64


def _words_before(gap: Column, count: int) -> Column:
    """The last ``count`` words of the text before a match, in small letters; empty if they are overlong."""
    words = F.substring_index(F.rtrim(F.translate(gap, "\t\n\r\v\f", "     ")), " ", -count)
    return F.when(F.char_length(words) <= count * LONGEST, F.lower(words)).otherwise("")


def _found(text: Column, kind: str, form: str) -> Column:
    """Each match with the text since the one before it; their lengths give all positions."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1))
    rows = F.transform(pairs, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("turn"), p["0"].alias("value"), F.char_length(p["1"]).alias("gap"),
        _words_before(p["1"], 1).alias("pattern"), _words_before(p["1"], 2).alias("context")))
    return F.when(F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True),
                  F.filter(rows, lambda r: r["value"].isNotNull()))


def _passes(kind: Column, value: Column) -> Column:
    """Whether a match of a form is a possible address or number."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.char_length(digits)
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    luhn = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + F.when(
        (n - i) % 2 == 1, doubled(F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(F.substring(digits, i, F.lit(1)).cast("int"))) % 10 == 0
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(n.between(13, 19), luhn).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(kind == "email"))


def trusted_patterns(found: DataFrame) -> DataFrame:
    """``words`` and ``as_kind`` for patterns that mostly come before personal data.

    ``found`` has ``pattern``, ``context``, ``kind`` and ``value``; the kind ``other`` is not known to be personal.
    """
    links = found.select("value", "kind", F.explode(F.array_distinct(F.array("pattern", "context"))).alias("words")).where("words != ''")
    links = stored(links.groupBy("words", "value").agg(F.min(F.when(F.col("kind") != "other", F.col("kind"))).alias("seed")), "pattern-links")
    doubt = F.log(1 - F.least(F.coalesce("trust", F.lit(0.0)), F.lit(0.999)))
    judged = links.select("words", "value", F.col("seed").alias("as_kind"), F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0).alias("score"))
    for turn in range(ROUNDS):
        good = F.col("score") >= TRUST
        patterns = stored(judged.groupBy("words").agg(
            F.avg("score").alias("trust"), F.count_if(good).alias("support"), F.mode(F.when(good, F.col("as_kind")), True).alias("as_kind"))
            .where((F.col("support") >= SEEDS) & (F.col("trust") > 0)).select("words", "as_kind", "trust"), "patterns")
        if turn == ROUNDS - 1:
            break
        # Only values after some pattern can be judged anew; all others keep to their seeds.
        reached = links.join(patterns, "words").groupBy("value").agg(
            F.sum(doubt).alias("doubts"), F.max_by("as_kind", "trust").alias("suggested"))
        judged = links.join(patterns.select("words", "trust"), "words", "left").join(reached, "value", "left").select(
            "words", "value", F.coalesce("seed", "suggested").alias("as_kind"),
            F.when(F.col("seed").isNotNull(), 1.0).otherwise(1 - F.exp(F.coalesce("doubts", F.lit(0.0)) - doubt)).alias("score"))
    return patterns.where(F.col("trust") >= TRUST).select("words", "as_kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``base`` and ``spans``, arrays of ``(place, kind, start, end)``.

    ``base`` has what the forms match, ``spans`` also what the patterns add; no added span
    overlaps another. Positions count code points, the end exclusive. Null texts are empty;
    rows without an id or with a repeated one each get their own row.
    """
    text = F.coalesce("text", F.lit(""))
    forms = [_found(text, kind, form) for kind, form in FORMS.items()] + [_found(text, "other", OTHER)]
    hits = F.when(text.rlike("[0-9@]"), F.concat(*(F.coalesce(f, F.array().cast(
        "array<struct<kind:string,turn:int,value:string,gap:int,pattern:string,context:string>>")) for f in forms)))
    before = Window.partitionBy("row", "kind").orderBy("turn")
    size = F.char_length("value")
    other = F.col("kind") == "other"
    # Parts of known values are no evidence of their own. Whole words only: what a fixed form matches may begin inside a word.
    before_known = F.regexp_extract(F.left("value", F.col("known_from") - F.col("start")), r"(?s)^(.*\S)\x20", 1)
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), hits.alias("hits"))
                   .select("row", "doc_id", F.explode_outer("hits").alias("hit")).select("row", "doc_id", "hit.*").repartition("row")
                   .withColumn("end", F.sum(F.col("gap") + size).over(before))
                   .withColumn("start", F.col("end") - size)
                   .withColumn("sure", F.coalesce(_passes(F.col("kind"), F.col("value")), F.lit(False)))
                   .where(F.col("kind").isNull() | (F.col("kind") == "other") | F.col("sure") | (F.col("turn") == 0))
                   .withColumn("known_from", F.min(F.when(F.col("sure"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"))))
                   .withColumn("known_until", F.max(F.when(F.col("sure"), F.col("end"))).over(Window.partitionBy("row").orderBy("start")))
                   .withColumn("value", F.when(other & (F.col("known_until") > F.col("start")), "")
                               .when(other & (F.col("known_from") < F.col("end")), before_known).otherwise(F.col("value")))
                   .withColumn("end", F.col("start") + size),
                   "personal-data")
    sure = F.col("sure")
    patterns = trusted_patterns(found.where((other & (F.col("value") != "")) | sure))
    place = lambda kind: F.array_position(F.array(*map(F.lit, FORMS)), kind).cast("int")
    span = lambda kind: F.struct(place(kind).alias("place"), kind.alias("kind"), "start", "end")
    marked = found.withColumn("unknown", other & (F.col("value") != ""))
    for column in ("context", "pattern"):
        marked = marked.join(patterns.toDF("words", f"{column}_kind"), (F.col(column) == F.col("words")) & F.col("unknown"), "left").drop("words")
    rows = (marked.withColumn("as_kind", F.coalesce("context_kind", "pattern_kind"))
            .groupBy("row").agg(
                F.first("doc_id").alias("doc_id"),
                F.array_sort(F.collect_list(F.when(sure, span(F.col("kind"))))).alias("base"),
                F.collect_list(F.when(F.col("as_kind").isNotNull(), span(F.col("as_kind")))).alias("more")))
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", "more")).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
