"""Finding personal data: fixed forms first, then what stands where such data usually stands.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form. These finds are the seeds of a bootstrap. The words around each value that could be an identifier
give it patterns ("call me at ...", "tel: ...", "from ... port"), and patterns and values are joined
in a graph. A pattern scores by how many of its values are known identifiers of a kind, a value by its
best pattern, and as values repeat in other patterns, the scores spread in a few rounds. Patterns
that score high then mark their remaining values as identifiers of that kind, though
these have no valid form: numbers without a country code, mistyped addresses and so on.

Everything is built from Spark's own functions. Positions are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kinds in their order, with the form to look for. Lookarounds keep the search linear: no match can begin inside a run.
FORMS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain, checked first as it is much cheaper.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
#: What could be an identifier: a number of several parts, or a run of characters with a digit or @.
VALUE = (r"""(?<![^\s"',;/:=<>])(?:[+(]?[0-9][0-9() .-]{5,24}[0-9](?![0-9])|[^\s"',;/:=<>0-9@]*+[0-9@][^\s"',;<>]*(?<![.:]))""")
#: Words around a value, up to three other characters from it and from each other.
TWO_BEFORE, LABEL = r"""(\p{L}++[^\p{L}]{1,3}\p{L}++[^\p{L}]{1,3})$""", r"""(\p{L}[\p{L}_-]*+ ?[:=] ?["']?)$"""
ONE_BEFORE, ONE_AFTER = r"(\p{L}++[^\p{L}]{1,3})$", r"^([^\p{L}]{1,3}\p{L}++)"
#: Up to so many texts' finds are sent to all tasks; beyond that, texts are shuffled to them.
MOST_SENT = 100_000
SPAN = "struct<start int, end int, kind int, value string>"


def spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches from left to right, as structs of start, end (exclusive), kind and value."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["found"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), f"array<{SPAN}>").alias("spans"))
    return F.aggregate(F.filter(parts, lambda p: p["found"].isNotNull()), none, add, lambda done: done["spans"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"), "card": luhn(digits),
            "phone": F.length(digits).between(10, 15)}[kind]


def known_forms(text: Column) -> Column:
    """Spans of all kinds that have a valid form, by start and kind; null texts have none."""
    none = F.from_json(F.lit("[]"), f"array<{SPAN}>")

    def of_kind(i: int, kind: str, form: str) -> Column:
        here = text.contains(HINTS[kind]) & text.rlike(form) if kind in HINTS else text.rlike(form)
        return F.when(here, F.filter(spans(text, form, i), lambda s: valid(kind, s["value"]))).otherwise(none)

    found = (of_kind(i, kind, form) for i, (kind, form) in enumerate(FORMS.items()))
    return F.array_sort(F.concat(*found), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))


def candidates(text: Column) -> Column:
    """Everything that could be an identifier: structs of start, end, value, and the characters before and after."""
    gaps = F.split(text, VALUE, -1)
    parts = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)), lambda gap, found: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(60)).alias("before"), found.alias("found")))
    parts = F.zip_with(parts, F.slice(gaps, F.lit(2), F.size(gaps)), lambda part, after: F.struct(part.alias("part"), F.left(after, F.lit(30)).alias("after")))

    def add(done: Column, next_part: Column) -> Column:
        part = next_part["part"]
        start = done["at"] + part["gap"]
        end = start + F.length(part["found"])
        one = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("value"), part["before"].alias("before"), next_part["after"].alias("after"))
        return F.struct(end.alias("at"), F.array_append(done["all"], one).alias("all"))

    kind = "array<struct<start int, end int, value string, before string, after string>>"
    none = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), kind).alias("all"))
    return F.aggregate(F.filter(parts, lambda p: p["part"]["found"].isNotNull()), none, add, lambda done: done["all"])


def patterns_of(value: Column, before: Column, after: Column) -> Column:
    """The patterns that a value stands in. Long numbers and other values have patterns of their own; short values have none."""
    before, after = (F.regexp_replace(F.lower(c), r"\s+", " ") for c in (before, after))
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    shape = F.when(value.rlike(r"^[+(]?[0-9][0-9() .-]*$"), F.when(digits >= 6, "#")).when(F.length(value) >= 6, "@")
    one, follows = F.regexp_extract(before, ONE_BEFORE, 1), F.regexp_extract(after, ONE_AFTER, 1)
    around = F.when((one != "") & (follows != ""), F.concat(one, shape, follows))
    alone = (F.concat(F.nullif(F.regexp_extract(before, p, 1), F.lit("")), shape) for p in (TWO_BEFORE, LABEL))
    return F.array_distinct(F.array_compact(F.array(*alone, around)))


def placed_values(df: DataFrame, text: str) -> DataFrame:
    """(text_id, start, end, value, seed, pattern) for each candidate in each pattern; seed is its kind if it has a valid form."""
    rows = (df.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
            .select(F.xxhash64("text").alias("text_id"), known_forms(F.col("text")).alias("known"), F.explode(candidates(F.col("text"))).alias("at")))
    same = F.filter("known", lambda k: (k["start"] < F.col("at.end")) & (F.col("at.start") < k["end"]))
    return rows.select("text_id", "at.start", "at.end", "at.value", F.get(same, F.lit(0))["kind"].alias("seed"),
                       F.explode(patterns_of(F.col("at.value"), F.col("at.before"), F.col("at.after"))).alias("pattern"))


def learn_patterns(placed: DataFrame, rounds: int = 3, confidence: float = 0.6, least_seeds: int = 5) -> DataFrame:
    """(pattern, kind) of the patterns that mark a kind of identifier, from ``placed_values`` of all texts.

    A pattern needs ``least_seeds`` different known identifiers of the kind and a score of ``confidence``, whatever else the texts hold.
    """
    edges = placed.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    seeded = edges.where("seed is not null").groupBy("pattern").count().where(F.col("count") >= least_seeds).select("pattern")
    edges = edges.join(seeded, "pattern", "left_semi").checkpoint()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    seeds = edges.where("seed is not null").groupBy("value", F.col("seed").alias("kind")).agg(F.lit(1.0).alias("score"))
    values = seeds
    for _ in range(rounds):
        patterns = (edges.join(values, "value").groupBy("pattern", "kind")
                    .agg(F.sum("score").alias("sum"), F.count_if(F.col("score") == 1).alias("seeds"))
                    .join(sizes, "pattern").withColumn("score", F.col("sum") / (F.col("values") + 1)).checkpoint())
        spread = edges.select("pattern", "value").join(patterns.select("pattern", "kind", "score"), "pattern").drop("pattern")
        values = spread.unionByName(seeds).groupBy("value", "kind").agg(F.max("score").alias("score"))
    strong = patterns.where((F.col("score") >= confidence) & (F.col("seeds") >= least_seeds))
    return strong.groupBy("pattern").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind")).checkpoint()


def find_personal_data(df: DataFrame, text: str = "text", learn: bool = True) -> DataFrame:
    """Adds ``known``, spans with a valid form, and ``found``, those and the ones that learned patterns reveal.

    Spans are structs of start, end (exclusive), kind (place in ``FORMS``) and value, by start and
    kind. Revealed spans never replace or overlap those with a valid form. Patterns are learned
    from ``df`` itself, unless ``learn`` is false. Null and empty texts have no spans; every row
    stays, and columns named known or found are replaced.
    """
    known = df.withColumn("known", known_forms(F.col(text)))
    if not learn:
        return known.withColumn("found", F.col("known"))
    placed = placed_values(df, text).checkpoint()
    revealed = (placed.where("seed is null").join(learn_patterns(placed), "pattern").groupBy("text_id", "start", "end", "value").agg(F.min("kind").alias("kind"))
                .groupBy("text_id").agg(F.collect_list(F.struct("start", "end", "kind", "value")).alias("more")).checkpoint())
    n = revealed.count()
    if not n:
        return known.withColumn("found", F.col("known"))
    names = [c for c in known.columns if c != "found"]
    # apart from the other columns, so that none of them can have the same name
    rows = known.select(F.struct(*names).alias("row"), F.xxhash64(text).alias("text_id"))
    rows = rows.join(F.broadcast(revealed) if n <= MOST_SENT else revealed, "text_id", "left")
    every = F.array_sort(F.concat("row.known", F.coalesce("more", F.from_json(F.lit("[]"), f"array<{SPAN}>"))))
    return rows.select(*(F.col("row")[c].alias(c) for c in names), every.alias("found"))


def spelled(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in FORMS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    kinds = F.array(*(F.lit(f"<{k.upper()}>") for k in FORMS))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.get(kinds, span["kind"]))).otherwise(done["out"]).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)
